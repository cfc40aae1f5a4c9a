SELECT route_id, source, destination,
       epoch_ms(make_timestamp(metric_year, metric_month, metric_day, metric_hour, 0, 0)) AS hour_start_ms,
       count(*) AS pairs, min(time_taken) AS min_minutes, avg(time_taken) AS mean_minutes
FROM segment_time_taken
WHERE time_taken > 0
GROUP BY ALL
