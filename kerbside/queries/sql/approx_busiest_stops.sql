SELECT (row_number() OVER (ORDER BY count(*) DESC, stop_id))::INT AS place, stop_id, count(*) AS visits
FROM stop_visits_by_hour
GROUP BY stop_id
QUALIFY place <= 20
