WITH spaced AS (
    SELECT *, (arrival_ms - lag(arrival_ms)
           OVER (PARTITION BY route_id, stop_id ORDER BY arrival_ms)) / 60000 AS minutes
    FROM stop_calls
)
SELECT route_id, stop_id, epoch_ms(arrival_ms)::DATE AS service_date, count(*) AS headways,
       avg(minutes) AS mean_minutes,
       max(minutes) AS max_minutes, sum(minutes * minutes) / nullif(2 * sum(minutes), 0) AS expected_wait_minutes
FROM spaced
WHERE minutes <= 60
GROUP BY ALL
