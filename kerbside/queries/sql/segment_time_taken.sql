SELECT vehicle_no, route_id, destination, source, metric_year, metric_month, metric_day, metric_hour,
       (timestamp_val - timestamp_source) / 1000 / 60 AS time_taken
FROM source_stop_times
JOIN stop_visits_by_hour USING (vehicle_no, metric_year, metric_month, metric_day, metric_hour)
WHERE route_id = routeid AND destination = stop_id
