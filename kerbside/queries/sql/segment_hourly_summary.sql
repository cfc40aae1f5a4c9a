SELECT route_id, source, destination, metric_year, metric_month, metric_day, metric_hour, count(*) AS pairs,
       count(ahead) AS forward_pairs, count(DISTINCT vehicle_no) AS vehicles,
       min(ahead) AS min_minutes, avg(ahead) AS mean_minutes, max(ahead) AS max_minutes
FROM (SELECT *, CASE WHEN time_taken > 0 THEN time_taken END AS ahead FROM segment_time_taken)
GROUP BY ALL
