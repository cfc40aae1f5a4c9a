SELECT route_id, source, destination, seq_no, timestamp_val AS timestamp_source, name, vehicle_no,
       metric_year, metric_month, metric_day, metric_hour
FROM route_stop_sequence LEFT JOIN stop_visits_by_hour ON route_id = routeid AND source = stop_id
