SELECT DISTINCT latitude, longitude FROM gps_ingest WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
