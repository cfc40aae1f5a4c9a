WITH daily AS (
    SELECT routeid AS route_id, userid, sessionstarttime, sessionendtime,
           unnest(range(sessionstarttime // 86400000, (sessionendtime - 1) // 86400000 + 1)) * 86400000 AS midnight
    FROM dispatch_session_upsert
    WHERE routeid IS NOT NULL
), instants AS (
    SELECT DISTINCT route_id, midnight, greatest(sessionstarttime, midnight) AS ms FROM daily
), counted AS (
    SELECT route_id, midnight, ms, count(DISTINCT userid) AS vehicles,
           count(DISTINCT userid) FILTER (sessionstarttime <= ms AND ms < sessionendtime) AS running
    FROM instants JOIN daily USING (route_id, midnight)
    GROUP BY ALL
)
SELECT route_id, epoch_ms(midnight)::DATE AS service_date, vehicles, running AS peak_vehicles, ms AS peak_ms
FROM counted
QUALIFY row_number() OVER (PARTITION BY route_id, midnight ORDER BY running DESC, ms) = 1
