WITH observed AS (
    SELECT stop_id, lat_stop, lon_stop, count(*) AS fixes, median(latitude) AS observed_lat,
           median(longitude) AS observed_lon
    FROM vehicle_steps JOIN nearest_stops n USING (latitude, longitude)
    WHERE state = 'standing' AND n.km <= 0.1
    GROUP BY ALL
)
SELECT * EXCLUDE (lat_stop, lon_stop), haversine(lat_stop, lon_stop, observed_lat, observed_lon) AS drift_km
FROM observed
WHERE fixes >= 5
