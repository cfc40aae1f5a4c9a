WITH placed AS (
    SELECT * FROM stop_catalog_merge WHERE abs(lat_stop) <= 90 AND abs(lon_stop) <= 180
), distances AS NOT MATERIALIZED (
    SELECT latitude, longitude, stop_id, haversine(latitude, longitude, lat_stop, lon_stop) AS km
    FROM ping_positions JOIN placed ON true
), best AS (
    SELECT latitude, longitude, min(km) AS km, arg_min(stop_id, (km, stop_id)) AS stop_id FROM distances GROUP BY ALL
), matches AS (
    SELECT *, round_even(km * 1000, 0) / 1000 AS distance FROM best JOIN placed USING (stop_id)
)
SELECT a.stop_id AS old_stop_id, b.stop_id AS new_stop_id, count(*) AS pings,
       count(*) FILTER (a.stop_id IS DISTINCT FROM b.stop_id OR a.name IS DISTINCT FROM b.name
           OR a.lat_stop IS DISTINCT FROM b.lat_stop OR a.lon_stop IS DISTINCT FROM b.lon_stop) AS changed_pings,
       count(*) FILTER (a.distance < 0.03) AS visits_before, count(*) FILTER (b.distance < 0.03) AS visits_after
FROM gps_dispatch_stop a LEFT JOIN matches b USING (latitude, longitude)
WHERE a.stop_id IS NOT NULL OR b.stop_id IS NOT NULL
GROUP BY ALL
