SELECT "timestamp" AS timestamp_val, stop_id, name, distance, routeid, vehicle_no, true AS is_stop,
       year(utc)::INT AS metric_year, month(utc)::INT AS metric_month, day(utc)::INT AS metric_day,
       hour(utc)::INT AS metric_hour
FROM (SELECT *, epoch_ms("timestamp") AS utc FROM gps_dispatch_stop WHERE distance < 0.03)
