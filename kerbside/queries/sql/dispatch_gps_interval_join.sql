SELECT sessionstarttime, sessionendtime, routeid, vehicle_no, longitude, latitude, "timestamp"
FROM dispatch_ingest
LEFT JOIN gps_ingest ON userid = vehicle_no AND "timestamp" BETWEEN sessionstarttime AND sessionendtime
