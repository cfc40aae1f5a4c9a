SELECT vehicle_no, "timestamp" AS start_ms, lead("timestamp")
       OVER (PARTITION BY vehicle_no ORDER BY "timestamp") AS end_ms,
       end_ms - start_ms AS gap_ms
FROM valid_pings
QUALIFY gap_ms > 120000 AND gap_ms <= 3600000
