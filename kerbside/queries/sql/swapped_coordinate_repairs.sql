WITH examined AS (
    SELECT vehicle_no, "timestamp", latitude, longitude FROM judged_pings
    WHERE coalesce(reason, 'bad_position') = 'bad_position' AND abs(longitude) <= 90 AND abs(latitude) <= 180
), slotted AS (
    SELECT DISTINCT *, "timestamp" // 120000 + unnest([-1, 0, 1]) AS slot FROM examined
), neighbours AS (
    SELECT p.vehicle_no, p."timestamp", p.latitude, p.longitude, abs(p."timestamp" - f."timestamp") / 3600000 AS hours,
           CASE WHEN abs(p.latitude) <= 90 THEN haversine(p.latitude, p.longitude, f.latitude, f.longitude) END AS sent_km,
           haversine(p.longitude, p.latitude, f.latitude, f.longitude) AS exchanged_km
    FROM slotted p JOIN gps_clean_fixes f ON p.vehicle_no = f.vehicle_no AND slot = f."timestamp" // 120000
    WHERE abs(p."timestamp" - f."timestamp") BETWEEN 1 AND 120000
), supports AS (
    SELECT vehicle_no, "timestamp", latitude, longitude,
           count(*) FILTER (sent_km / hours <= 120) AS support_before,
           count(*) FILTER (exchanged_km / hours <= 120) AS support_after
    FROM neighbours GROUP BY ALL
)
SELECT vehicle_no, "timestamp", e.longitude AS latitude, e.latitude AS longitude, support_before, support_after
FROM examined e JOIN supports USING (vehicle_no, "timestamp", latitude, longitude)
WHERE support_after > support_before AND support_after >= 2
