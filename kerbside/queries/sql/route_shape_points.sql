WITH numbers AS (
    SELECT route_id, [
        list_sum([((ascii(code[i]) - 63) & 31)::BIGINT << (5 * (i - 1)) FOR i IN range(1, len(code) + 1)])::BIGINT
        FOR code IN regexp_extract_all(poly, '[_-~]*[?-^]')
    ] AS zigzag
    FROM route_raw
    WHERE regexp_full_match(poly, '([_-~]{0,6}[?-^])+')
), moves AS (
    SELECT route_id, unnest([if(n % 2 = 0, n // 2, -(n + 1) // 2) FOR n IN zigzag]) AS move,
           generate_subscripts(zigzag, 1) AS i
    FROM numbers
    WHERE len(zigzag) % 2 = 0
), points AS (
    SELECT route_id, (i // 2)::INT AS point_no, (sum(move) FILTER (i % 2 = 1) OVER w)::BIGINT / 100000 AS latitude,
           (sum(move) FILTER (i % 2 = 0) OVER w)::BIGINT / 100000 AS longitude
    FROM moves
    WINDOW w AS (PARTITION BY route_id ORDER BY i)
    QUALIFY i % 2 = 0
), paired AS (
    SELECT *, lag(latitude, 1, latitude) OVER w AS lat, lag(longitude, 1, longitude) OVER w AS lon
    FROM points
    WHERE route_id NOT IN (SELECT route_id FROM points WHERE abs(latitude) > 90 OR abs(longitude) > 180)
    WINDOW w AS (PARTITION BY route_id ORDER BY point_no)
)
SELECT route_id, point_no, latitude, longitude,
       sum(haversine(lat, lon, latitude, longitude)) OVER (PARTITION BY route_id ORDER BY point_no) AS along_km
FROM paired
