SELECT vehicle_no, sessionstarttime, sessionendtime, routeid, "timestamp", latitude, longitude
FROM landed_dispatch d JOIN judged_pings ON userid = vehicle_no
     AND "timestamp" BETWEEN sessionstarttime AND sessionendtime
WHERE delay_us BETWEEN 0 AND 604800000000
  AND epoch_us(d.landed_at) - sessionstarttime::HUGEINT * 1000 BETWEEN 0 AND 604800000000
  AND sessionendtime::HUGEINT - sessionstarttime BETWEEN 1 AND 86400000
