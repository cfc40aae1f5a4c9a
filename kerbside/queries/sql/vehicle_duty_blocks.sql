WITH reached AS (
    SELECT *, max(sessionendtime) OVER (PARTITION BY userid ORDER BY sessionstarttime
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM dispatch_session_upsert
), numbered AS (
    SELECT *, sum(if(sessionstarttime - reach <= 1800000, 0, 1))
           OVER (PARTITION BY userid ORDER BY sessionstarttime) AS duty
    FROM reached
)
SELECT userid, min(sessionstarttime) AS start_ms, max(sessionendtime) AS end_ms, count(*) AS sessions,
       count(DISTINCT routeid) AS routes,
       sum(greatest(0, sessionendtime - greatest(sessionstarttime, reach)))::BIGINT AS service_ms,
       end_ms - start_ms - service_ms AS layover_ms
FROM numbered
GROUP BY userid, duty
