SELECT * FROM stop_visits_by_hour
