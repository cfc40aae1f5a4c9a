WITH pools AS (
    SELECT ag AS agency, source, destination, count(*) AS legs, avg(minutes) / 60 AS mean_hours
    FROM segment_legs JOIN route_raw USING (route_id)
    WHERE ag != ''
    GROUP BY ALL
), speeds AS (
    SELECT pools.*, haversine(a.lat_stop, a.lon_stop, b.lat_stop, b.lon_stop) AS km, km / mean_hours AS kmh
    FROM pools JOIN stop_ingest a ON a.stop_id = source JOIN stop_ingest b ON b.stop_id = destination
    WHERE legs >= 3
)
SELECT agency, (row_number() OVER (PARTITION BY agency ORDER BY round(kmh, 3), source, destination))::INT AS place,
       source, destination, legs, km, kmh
FROM speeds
QUALIFY place <= 10
