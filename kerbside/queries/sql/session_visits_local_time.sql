SELECT sessionstarttime, sessionendtime, routeid, vehicle_no, "timestamp", stop_id, name,
       year(clock)::INT AS local_year, month(clock)::INT AS local_month, day(clock)::INT AS local_day,
       hour(clock)::INT AS local_hour, minute(clock)::INT AS local_minute
FROM (SELECT *, epoch_ms("timestamp") + INTERVAL 330 MINUTE AS clock FROM gps_dispatch_stop WHERE distance < 0.03)
