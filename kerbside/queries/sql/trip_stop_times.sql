WITH places AS (
    SELECT userid, sessionstarttime, route_id, stop_no, stop_id,
           row_number() OVER (PARTITION BY userid, sessionstarttime, stop_id ORDER BY stop_no) AS turn
    FROM dispatch_session_upsert JOIN numbered_stops ON routeid = route_id
), calls AS (
    SELECT *, row_number() OVER (PARTITION BY userid, sessionstarttime, stop_id ORDER BY arrival_ms) AS turn
    FROM session_calls
), framed AS (
    SELECT *, max(stop_no) FILTER (arrival_ms IS NOT NULL) OVER behind AS from_no,
           arg_max(departure_ms, stop_no) OVER behind AS from_ms,
           min(stop_no) FILTER (arrival_ms IS NOT NULL) OVER ahead AS to_no, arg_min(arrival_ms, stop_no)
                OVER ahead AS to_ms
    FROM places LEFT JOIN calls USING (userid, sessionstarttime, route_id, stop_id, turn)
    WINDOW behind AS (PARTITION BY userid, sessionstarttime ORDER BY stop_no),
           ahead AS (PARTITION BY userid, sessionstarttime ORDER BY stop_no DESC)
), estimated AS (
    SELECT *, from_ms + floor((to_ms - from_ms) * (stop_no - from_no) / nullif(to_no - from_no, 0))::BIGINT AS guess
           FROM framed
)
SELECT userid, sessionstarttime, route_id, stop_no, stop_id,
       CASE WHEN arrival_ms IS NOT NULL THEN 'observed'
            WHEN guess IS NOT NULL THEN 'interpolated' ELSE 'unknown' END AS basis,
       coalesce(arrival_ms, guess) AS arrival_ms, coalesce(departure_ms, guess) AS departure_ms
FROM estimated
