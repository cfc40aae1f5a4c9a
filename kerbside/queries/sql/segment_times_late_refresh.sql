WITH visits AS (
    SELECT routeid, vehicle_no, stop_id, "timestamp", date_trunc('hour', epoch_ms("timestamp")) AS utc,
           delay_us > 3600000000 AS late
    FROM judged_pings
    JOIN nearest_stops USING (latitude, longitude)
    JOIN dispatch_ingest ON userid = vehicle_no AND "timestamp" BETWEEN sessionstarttime AND sessionendtime
    WHERE distance < 0.03
), starts AS MATERIALIZED (
    SELECT * FROM route_stop_sequence JOIN visits ON routeid = route_id AND stop_id = source
)
SELECT route_id, year(a.utc)::INT AS metric_year, month(a.utc)::INT AS metric_month, day(a.utc)::INT AS metric_day,
       hour(a.utc)::INT AS metric_hour, count(*) FILTER (NOT a.late AND NOT b.late) AS rows_before,
       count(*) AS rows_after,
       sum(b.timestamp - a.timestamp)::BIGINT AS total_ms
FROM starts a
JOIN visits b ON b.routeid = route_id AND b.stop_id = destination AND b.vehicle_no = a.vehicle_no AND b.utc = a.utc
GROUP BY ALL
