SELECT route_id, source, destination, if(isodow(epoch_ms(departure_ms)) >= 6, 'weekend', 'weekday') AS day_type,
       hour(epoch_ms(departure_ms))::INT AS hour_of_day, count(*) AS legs, avg(minutes) AS mean_minutes,
       quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM segment_legs
GROUP BY ALL
