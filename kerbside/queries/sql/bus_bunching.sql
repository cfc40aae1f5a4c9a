WITH meetings AS (
    SELECT route_id, stop_id, a.vehicle_no AS vehicle_a, b.vehicle_no AS vehicle_b,
           least(a.arrival_ms, b.arrival_ms) AS ms, abs(a.arrival_ms - b.arrival_ms) AS gap
    FROM stop_calls a JOIN stop_calls b USING (route_id, stop_id)
    WHERE a.vehicle_no < b.vehicle_no AND gap <= 120000
)
SELECT route_id, epoch_ms(ms)::DATE AS service_date, vehicle_a, vehicle_b, count(*) AS meetings,
       count(DISTINCT stop_id) AS stops, min(ms) AS first_ms, max(ms) AS last_ms, min(gap) AS least_gap_ms
FROM meetings
GROUP BY ALL
