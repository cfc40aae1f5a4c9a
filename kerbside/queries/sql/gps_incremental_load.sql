SELECT landed_at::DATE AS landing_date,
       CASE WHEN "timestamp" BETWEEN 0 AND 253402300799999 THEN epoch_ms("timestamp")::DATE END AS event_date,
       count(*) AS pings, count(DISTINCT vehicle_no) AS vehicles
FROM landed_pings
GROUP BY ALL
