SELECT DISTINCT vehicle_no, "timestamp", latitude, longitude FROM valid_pings
