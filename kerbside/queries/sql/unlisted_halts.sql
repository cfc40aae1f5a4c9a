WITH RECURSIVE positions AS (
    SELECT vehicle_no, latitude, longitude, floor(latitude * 5000)::INT AS y, floor(longitude * 5000)::INT AS x
    FROM steps_in_service LEFT JOIN nearest_stops n USING (latitude, longitude)
    WHERE state = 'standing' AND in_service AND (n.km IS NULL OR n.km > 0.06)
), dense AS (
    SELECT y, x FROM positions GROUP BY ALL HAVING count(*) >= 5
), reached AS (
    SELECT y, x, [y, x] AS label FROM dense
    UNION
    SELECT d.y, d.x, label FROM reached r
    JOIN dense d ON d.y BETWEEN r.y - 1 AND r.y + 1 AND d.x BETWEEN r.x - 1 AND r.x + 1
)
SELECT label[1] AS cell_y, label[2] AS cell_x, count(DISTINCT (y, x)) AS cells, count(*) AS fixes,
       count(DISTINCT vehicle_no) AS vehicles, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM positions JOIN (SELECT y, x, min(label) AS label FROM reached GROUP BY ALL) USING (y, x)
GROUP BY ALL
