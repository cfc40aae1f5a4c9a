WITH paired AS (
    SELECT vehicle_no, lag("timestamp") OVER w AS start_ms, "timestamp" AS end_ms, latitude, longitude,
           lag(latitude) OVER w AS lat, lag(longitude) OVER w AS lon
    FROM gps_clean_fixes
    WINDOW w AS (PARTITION BY vehicle_no ORDER BY "timestamp")
)
SELECT * EXCLUDE (lat, lon), haversine(lat, lon, latitude, longitude) AS km,
       km / ((end_ms - start_ms) / 3600000) AS kmh,
       CASE WHEN end_ms - start_ms > 120000 THEN 'gap' WHEN kmh > 120 THEN 'jump'
            WHEN kmh < 3 THEN 'standing' ELSE 'moving' END AS state
FROM paired
WHERE start_ms IS NOT NULL
