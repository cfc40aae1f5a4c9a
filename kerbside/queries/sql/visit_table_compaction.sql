SELECT make_date(metric_year, metric_month, metric_day) AS visit_date, routeid, count(*) AS visits,
       count(DISTINCT vehicle_no) AS vehicles, count(DISTINCT metric_hour)::INT AS hours,
       min(timestamp_val) AS first_ms, max(timestamp_val) AS last_ms
FROM stop_visits_by_hour
GROUP BY ALL
