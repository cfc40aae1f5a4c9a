SELECT *, epoch_us(landed_at) - "timestamp"::HUGEINT * 1000 AS delay_us, CASE
    WHEN vehicle_no IS NULL THEN 'no_vehicle'
    WHEN delay_us IS NULL OR delay_us NOT BETWEEN 0 AND 604800000000 THEN 'bad_time'
    WHEN latitude IS NULL OR longitude IS NULL OR abs(latitude) > 90 OR abs(longitude) > 180
         OR latitude = 0 AND longitude = 0 THEN 'bad_position' END AS reason
FROM landed_pings
