WITH mended AS (
    SELECT vehicle_no, landed_at, as_integer("timestamp") AS number,
           replace(latitude, ',', '.') AS lat, replace(longitude, ',', '.') AS lon,
           contains(latitude || longitude, ',') AS decimal_comma,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?Z')
                THEN epoch_ms(try_cast("timestamp" AS TIMESTAMP)) END AS iso_ms
    FROM gps_raw
), typed AS (
    SELECT vehicle_no, CASE WHEN number BETWEEN 1000000000 AND 9999999999 THEN number * 1000
                            ELSE coalesce(number, iso_ms) END AS "timestamp",
           as_decimal(lat) AS latitude, as_decimal(lon) AS longitude, decimal_comma,
           CASE WHEN number BETWEEN 1000000000 AND 9999999999 THEN 'seconds'
                WHEN iso_ms IS NOT NULL THEN 'iso_text' END AS time_fault,
           landed_at
    FROM mended
)
SELECT * EXCLUDE (landed_at) FROM typed
WHERE (decimal_comma OR time_fault IS NOT NULL) AND vehicle_no != ''
  AND epoch_us(landed_at) - "timestamp"::HUGEINT * 1000 BETWEEN 0 AND 604800000000
  AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)
