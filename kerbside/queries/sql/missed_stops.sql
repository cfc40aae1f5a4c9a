SELECT route_id, stop_no, stop_id, count(*) FILTER (basis != 'unknown') AS passed,
       count(*) FILTER (basis = 'interpolated') AS missed, missed / nullif(passed, 0) AS missed_share
FROM numbered_stops LEFT JOIN trip_stop_times USING (route_id, stop_no, stop_id)
GROUP BY route_id, stop_no, stop_id
