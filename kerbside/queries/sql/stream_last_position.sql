SELECT vehicle_no, "timestamp", latitude, longitude, min("timestamp") OVER w AS first_ms, count(*) OVER w AS pings
FROM valid_pings
WINDOW w AS (PARTITION BY vehicle_no)
QUALIFY row_number() OVER (PARTITION BY vehicle_no ORDER BY "timestamp" DESC, landed_at, latitude, longitude) = 1
