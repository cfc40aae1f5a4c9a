SELECT 'dispatch' AS table_name, count(*) AS row_count, count(DISTINCT userid) AS distinct_ids,
       count(*) - count(userid) AS null_ids,
       count(*) FILTER (sessionstarttime IS NULL OR sessionendtime IS NULL OR count IS NULL) AS incomplete_rows
FROM dispatch_ingest
UNION ALL
SELECT 'gps_raw', count(*), count(DISTINCT vehicle_no), count(*) - count(vehicle_no),
       count(*) FILTER (latitude IS NULL OR longitude IS NULL OR "timestamp" IS NULL)
FROM gps_ingest
UNION ALL
SELECT 'route_info', count(*), count(DISTINCT route_id), count(*) - count(route_id), 0 FROM route_ingest
UNION ALL
SELECT 'stop_info', count(*), count(DISTINCT stop_id), count(*) - count(stop_id),
       count(*) FILTER (lat_stop IS NULL OR lon_stop IS NULL)
FROM stop_ingest
