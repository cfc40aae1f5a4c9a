SELECT * FROM stop_calls
