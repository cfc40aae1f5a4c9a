WITH weekly AS (
    SELECT route_id, source, destination, date_trunc('week', epoch_ms(departure_ms))::DATE AS week_start,
           count(*) AS legs, avg(minutes) AS mean_minutes
    FROM segment_legs
    GROUP BY ALL
), shifted AS (
    SELECT route_id, source, destination, week_start + 7 AS week_start, mean_minutes AS previous_minutes FROM weekly
)
SELECT *, mean_minutes / previous_minutes AS ratio
FROM weekly LEFT JOIN shifted USING (route_id, source, destination, week_start)
