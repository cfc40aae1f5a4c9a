WITH around AS (
    SELECT *, "timestamp" // 15000 + unnest([-1, 0, 1]) AS slot FROM gps_clean_fixes
), contacts AS (
    SELECT a.vehicle_no AS vehicle_a, b.vehicle_no AS vehicle_b, least(a.timestamp, b.timestamp) AS ms,
           haversine(a.latitude, a.longitude, b.latitude, b.longitude) AS km
    FROM gps_clean_fixes a JOIN around b ON a.timestamp // 15000 = slot
    WHERE a.vehicle_no < b.vehicle_no AND abs(a.timestamp - b.timestamp) <= 15000 AND km <= 0.05
)
SELECT vehicle_a, vehicle_b, epoch_ms(ms)::DATE AS contact_date, count(*) AS contacts, min(ms) AS first_ms,
       max(ms) AS last_ms, min(km) AS least_km
FROM contacts
GROUP BY ALL
