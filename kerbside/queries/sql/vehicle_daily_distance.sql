SELECT vehicle_no, epoch_ms(end_ms)::DATE AS service_date, sum(if(in_service, km, 0)) AS service_km,
       sum(if(in_service, 0, km)) AS dead_km, sum(end_ms - start_ms)::BIGINT AS moving_ms
FROM steps_in_service
WHERE state = 'moving'
GROUP BY ALL
