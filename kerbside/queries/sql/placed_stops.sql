SELECT * FROM stop_ingest WHERE abs(lat_stop) <= 90 AND abs(lon_stop) <= 180
