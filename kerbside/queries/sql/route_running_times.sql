WITH medians AS (
    SELECT route_id, source, destination, count(*) AS drives, median(minutes) AS median_minutes
    FROM segment_legs
    GROUP BY ALL
)
SELECT route_id, seq_no, source, destination, coalesce(drives, 0) AS legs, median_minutes,
       sum(median_minutes) OVER w AS elapsed_minutes, seq_no - count(drives) OVER w AS unmeasured
FROM route_stop_sequence LEFT JOIN medians USING (route_id, source, destination)
WHERE route_id IN (SELECT route_id FROM medians)
WINDOW w AS (PARTITION BY route_id ORDER BY seq_no)
