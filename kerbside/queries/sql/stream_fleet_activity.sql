SELECT window_start_ms, floor(latitude * 10)::INT AS area_y, floor(longitude * 10)::INT AS area_x, count(*) AS pings,
       count(DISTINCT vehicle_no) AS vehicles
FROM (SELECT *, ("timestamp" // 300000 - unnest([0, 1, 2])) * 300000 AS window_start_ms FROM valid_pings)
GROUP BY ALL
