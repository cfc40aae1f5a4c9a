SELECT userid, a.sessionstarttime AS first_start, b.sessionstarttime AS second_start, a.routeid AS first_route,
       b.routeid AS second_route, least(a.sessionendtime, b.sessionendtime) - b.sessionstarttime AS overlap_ms
FROM dispatch_session_upsert a JOIN dispatch_session_upsert b USING (userid)
WHERE a.sessionstarttime < b.sessionstarttime AND b.sessionstarttime <= a.sessionendtime
