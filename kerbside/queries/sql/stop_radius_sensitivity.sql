SELECT routeid, radius_m, count(*) FILTER (metres < radius_m) AS visits,
       count(DISTINCT stop_id) FILTER (metres < radius_m) AS stops, visits / count(*) AS share
FROM (SELECT *, round(distance * 1000) AS metres, unnest([10, 20, 30, 50, 75, 100]) AS radius_m FROM gps_dispatch_stop)
WHERE routeid IS NOT NULL AND distance IS NOT NULL
GROUP BY routeid, radius_m
