WITH marked AS (
    SELECT *, reason IS NULL AND row_number()
           OVER (PARTITION BY vehicle_no, "timestamp", reason ORDER BY landed_at) = 1 AS kept
    FROM judged_pings
)
SELECT vehicle_no, landed_at::DATE AS landing_date, count(*) AS pings,
       count(*) FILTER (reason = 'bad_time') AS bad_time,
       count(*) FILTER (reason = 'bad_position') AS bad_position,
       count(*) FILTER (reason IS NULL AND NOT kept) AS duplicates,
       count(*) FILTER (kept) AS fixes, count(*) FILTER (kept AND delay_us > 3600000000) AS late_fixes,
       (max(delay_us // 1000) FILTER (kept))::BIGINT AS max_delay_ms
FROM marked
WHERE vehicle_no IS NOT NULL
GROUP BY ALL
