WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY route_id) AS segments FROM distinct_segments
)
SELECT a.route_id AS route_a, b.route_id AS route_b, a.segments AS segments_a, b.segments AS segments_b,
       count(*) AS shared, count(*) / (a.segments + b.segments - count(*)) AS similarity
FROM sized a JOIN sized b USING (source, destination)
WHERE a.route_id < b.route_id
GROUP BY 1, 2, 3, 4
