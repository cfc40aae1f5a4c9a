SELECT CASE grouping(ag, route_id, leg_date) WHEN 0 THEN 'day' WHEN 1 THEN 'route'
       WHEN 3 THEN 'agency' ELSE 'total' END AS level,
       ag AS agency, route_id, leg_date, count(*) AS legs, count(DISTINCT vehicle_no) AS vehicles,
       count(DISTINCT (source, destination)) AS segments, sum(minutes) AS total_minutes, avg(minutes) AS mean_minutes
FROM (SELECT *, epoch_ms(departure_ms)::DATE AS leg_date FROM segment_legs JOIN route_ingest USING (route_id))
GROUP BY ROLLUP (ag, route_id, leg_date)
HAVING count(*) > 0
