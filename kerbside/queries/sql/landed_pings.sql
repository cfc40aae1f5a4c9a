SELECT nullif(vehicle_no, '') AS vehicle_no, as_decimal(latitude) AS latitude, as_decimal(longitude) AS longitude,
       as_integer("timestamp") AS "timestamp", landed_at
FROM gps_raw
