SELECT vehicle_no, "timestamp", latitude, longitude, count(*) OVER (PARTITION BY vehicle_no, "timestamp") AS copies
FROM valid_pings
QUALIFY row_number() OVER (PARTITION BY vehicle_no, "timestamp" ORDER BY landed_at, latitude, longitude) = 1
