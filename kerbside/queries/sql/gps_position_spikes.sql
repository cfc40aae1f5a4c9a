WITH framed AS (
    SELECT *, lag(f) OVER w AS a, lead(f) OVER w AS b FROM gps_clean_fixes f
    WINDOW w AS (PARTITION BY vehicle_no ORDER BY "timestamp")
)
SELECT vehicle_no, "timestamp", latitude, longitude, haversine(a.latitude, a.longitude, latitude, longitude) AS leap_km
FROM framed
WHERE leap_km / (("timestamp" - a.timestamp) / 3600000) > 120
  AND haversine(latitude, longitude, b.latitude, b.longitude) / ((b.timestamp - "timestamp") / 3600000) > 120
  AND haversine(a.latitude, a.longitude, b.latitude, b.longitude) / ((b.timestamp - a.timestamp) / 3600000) <= 120
