WITH ticks AS (
    SELECT *, unnest(range((start_ms // 60000 + 1) * 60000, end_ms, 60000)) AS minute_ms
    FROM vehicle_steps
    WHERE state IN ('moving', 'standing')
)
SELECT t.vehicle_no, minute_ms,
       f.latitude + (t.latitude - f.latitude) * (minute_ms - start_ms) / (end_ms - start_ms) AS latitude,
       f.longitude + (t.longitude - f.longitude) * (minute_ms - start_ms) / (end_ms - start_ms) AS longitude,
       true AS interpolated
FROM ticks t JOIN gps_clean_fixes f ON f.vehicle_no = t.vehicle_no AND f.timestamp = start_ms
UNION ALL
SELECT vehicle_no, "timestamp", latitude, longitude, false FROM gps_clean_fixes WHERE "timestamp" % 60000 = 0
