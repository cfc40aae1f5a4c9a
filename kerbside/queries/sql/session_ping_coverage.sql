WITH held AS (
    SELECT userid, sessionstarttime, list("timestamp" ORDER BY "timestamp") AS times FROM session_fixes GROUP BY ALL
), framed AS (
    SELECT *, list_concat([sessionstarttime], times, [sessionendtime]) AS series
    FROM dispatch_session_upsert LEFT JOIN held USING (userid, sessionstarttime)
)
SELECT userid, sessionstarttime, routeid, coalesce(len(times), 0) AS fixes, times[1] AS first_ms, times[-1] AS last_ms,
       list_max([pair[2] - pair[1] FOR pair IN list_zip(series, series[2:])]) AS longest_gap_ms
FROM framed
