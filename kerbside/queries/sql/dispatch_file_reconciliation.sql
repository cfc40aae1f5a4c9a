WITH trips AS (
    SELECT userid, sessionstarttime, sessionendtime, routeid, count(*) AS lines
    FROM dispatch_file_load
    WHERE userid IS NOT NULL AND sessionendtime::HUGEINT - sessionstarttime BETWEEN 1 AND 86400000
    GROUP BY ALL
)
SELECT t.*, known_start, known_route,
       CASE WHEN known_start IS NULL THEN 'missing'
            WHEN routeid IS NOT DISTINCT FROM known_route THEN 'known' ELSE 'other_route' END AS verdict
FROM trips t LEFT JOIN LATERAL (
    SELECT s.sessionstarttime AS known_start, s.routeid AS known_route,
           least(s.sessionendtime, t.sessionendtime) - greatest(s.sessionstarttime, t.sessionstarttime) AS shared_ms
    FROM dispatch_session_upsert s
    WHERE s.userid = t.userid AND 2 * shared_ms >= t.sessionendtime - t.sessionstarttime
    ORDER BY s.routeid IS NOT DISTINCT FROM t.routeid DESC, shared_ms DESC, known_start DESC
    LIMIT 1
) ON true
