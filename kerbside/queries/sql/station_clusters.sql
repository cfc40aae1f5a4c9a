WITH RECURSIVE links AS (
    SELECT unnest([stop_a, stop_b]) AS near, unnest([stop_b, stop_a]) AS far FROM nearby_stop_pairs WHERE km <= 0.05
), reached AS (
    SELECT stop_id, stop_id AS label FROM placed_stops
    UNION
    SELECT far, label FROM reached JOIN links ON near = stop_id
)
SELECT stop_id, station_id, count(*) OVER w AS station_stops, avg(lat_stop) OVER w AS station_lat,
       avg(lon_stop) OVER w AS station_lon
FROM (SELECT stop_id, min(label) AS station_id FROM reached GROUP BY ALL) JOIN placed_stops USING (stop_id)
WINDOW w AS (PARTITION BY station_id)
