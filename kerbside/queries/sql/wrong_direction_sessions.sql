WITH moves AS (
    SELECT *, lead(stop_id) OVER (PARTITION BY userid, sessionstarttime ORDER BY arrival_ms, stop_id) AS next_id
    FROM session_calls
), listed AS (
    SELECT route_id, list([source, destination]) AS pairs FROM route_stop_sequence GROUP BY ALL
)
SELECT userid, sessionstarttime, route_id, count(*) FILTER (list_contains(pairs, [stop_id, next_id])) AS forward_moves,
       count(*) FILTER (list_contains(pairs, [next_id, stop_id])) AS backward_moves
FROM moves JOIN listed USING (route_id)
GROUP BY ALL
HAVING backward_moves > forward_moves
