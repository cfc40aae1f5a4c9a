WITH numbered AS (
    SELECT *, count(*) FILTER (state != 'standing') OVER (PARTITION BY vehicle_no ORDER BY end_ms) AS spell
           FROM vehicle_steps
), spells AS (
    SELECT vehicle_no, min(start_ms) AS start_ms, max(end_ms) AS end_ms, count(*) AS step_count,
           arg_min(latitude, end_ms) AS latitude, arg_min(longitude, end_ms) AS longitude
    FROM numbered
    WHERE state = 'standing'
    GROUP BY vehicle_no, spell
)
SELECT *, EXISTS (SELECT 1 FROM dispatch_session_upsert
                  WHERE userid = vehicle_no AND sessionstarttime <= start_ms AND end_ms <= sessionendtime) AS in_session
FROM spells
WHERE end_ms - start_ms >= 300000
