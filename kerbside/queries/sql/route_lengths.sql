WITH paired AS (
    SELECT route_id, lat_stop, lon_stop, lag(lat_stop) OVER w AS lat, lag(lon_stop) OVER w AS lon
    FROM numbered_stops JOIN placed_stops USING (stop_id)
    WINDOW w AS (PARTITION BY route_id ORDER BY stop_no)
), chains AS (
    SELECT route_id, count(*) AS placed, sum(haversine(lat, lon, lat_stop, lon_stop)) AS chain_km,
           max(haversine(lat, lon, lat_stop, lon_stop)) AS widest_km
    FROM paired
    GROUP BY ALL
)
SELECT route_id, (SELECT count(*) FROM numbered_stops n WHERE n.route_id = r.route_id)::INT AS stops,
       coalesce(placed, 0)::INT AS placed_stops, chain_km, widest_km,
       (SELECT max(along_km) FROM route_shape_points p WHERE p.route_id = r.route_id) AS shape_km,
       as_decimal(distance) / 1000 AS declared_km
FROM route_raw r LEFT JOIN chains USING (route_id)
