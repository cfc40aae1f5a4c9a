WITH named AS (
    SELECT *, nullif(lower(nfc_normalize(trim(name, ' '))), '') AS folded FROM placed_stops
)
SELECT a.stop_id AS stop_a, b.stop_id AS stop_b, haversine(a.lat_stop, a.lon_stop, b.lat_stop, b.lon_stop) AS km,
       coalesce(a.folded = b.folded, false) AS same_name
FROM named a JOIN named b ON b.lat_stop BETWEEN a.lat_stop - 0.003 AND a.lat_stop + 0.003
WHERE a.stop_id < b.stop_id AND km <= 0.3
