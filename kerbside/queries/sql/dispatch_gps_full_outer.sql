SELECT userid, sessionstarttime, sessionendtime, routeid, vehicle_no, longitude, latitude, "timestamp"
FROM dispatch_ingest
FULL JOIN gps_ingest ON userid = vehicle_no AND "timestamp" >= sessionstarttime AND "timestamp" <= sessionendtime
