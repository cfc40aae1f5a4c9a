WITH pieces AS (
    SELECT route_id, a.latitude AS lat, a.longitude AS lon, b.latitude - a.latitude AS dy,
           b.longitude - a.longitude AS dlon
    FROM route_shape_points a JOIN (SELECT * REPLACE (point_no - 1 AS point_no) FROM route_shape_points) b
    USING (route_id, point_no)
), planar AS (
    SELECT userid, sessionstarttime, route_id, "timestamp", (lon - longitude) * cos(radians(latitude)) AS x,
           lat - latitude AS y, dlon * cos(radians(latitude)) AS dx, dy
    FROM session_fixes JOIN pieces USING (route_id)
), projected AS (
    SELECT *, if(dx = 0 AND dy = 0, 0, least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy)))) AS t FROM planar
), offsets AS (
    SELECT userid, sessionstarttime, route_id, "timestamp",
           sqrt(min((x + t * dx) * (x + t * dx) + (y + t * dy) * (y + t * dy))) * 6371 * pi() / 180 AS km
    FROM projected
    GROUP BY ALL
)
SELECT userid, sessionstarttime, route_id, count(*) AS fixes, count(*) FILTER (km > 0.1) AS off_route_fixes,
       max(km) AS max_offset_km
FROM offsets
GROUP BY ALL
