SELECT nullif(stop_id, '') AS stop_id, nullif(name, '') AS name, as_decimal(lat) AS lat_stop,
       as_decimal(lon) AS lon_stop
FROM stop_raw
