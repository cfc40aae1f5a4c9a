WITH timed AS (
    SELECT source, destination, departure_ms // 3600000 AS hour_no, arrival_ms - departure_ms AS ms,
           median(arrival_ms - departure_ms) OVER (PARTITION BY source, destination) AS usual_ms
    FROM segment_legs
), congested AS (
    SELECT source, destination, hour_no, usual_ms, count(*) AS legs, avg(ms) AS mean_ms,
           hour_no - row_number() OVER (PARTITION BY source, destination ORDER BY hour_no) AS episode
    FROM timed
    GROUP BY source, destination, hour_no, usual_ms
    HAVING 2 * sum(ms) > 3 * usual_ms * count(*)
)
SELECT source, destination, min(hour_no) * 3600000 AS start_ms, count(*)::INT AS hours, sum(legs)::BIGINT AS legs,
       usual_ms / 60000 AS usual_minutes, max(mean_ms) / 60000 AS worst_minutes
FROM congested
GROUP BY source, destination, usual_ms, episode
