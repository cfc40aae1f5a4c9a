WITH distances AS NOT MATERIALIZED (
    SELECT latitude, longitude, stop_id, haversine(latitude, longitude, lat_stop, lon_stop) AS km
    FROM ping_positions JOIN placed_stops ON true
), best AS (
    SELECT latitude, longitude, min(km) AS km, arg_min(stop_id, (km, stop_id)) AS stop_id FROM distances GROUP BY ALL
)
SELECT *, round_even(km * 1000, 0) / 1000 AS distance FROM best JOIN placed_stops USING (stop_id)
