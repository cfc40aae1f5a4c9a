SELECT floor(latitude * 500)::INT AS cell_y, floor(longitude * 500)::INT AS cell_x,
       hour(epoch_ms(end_ms))::INT AS hour_of_day,
       count(*) AS step_count, count(*) FILTER (state = 'standing') AS standing_steps,
       count(DISTINCT vehicle_no) AS vehicles,
       sum(km) / (sum(end_ms - start_ms) / 3600000) AS kmh
FROM vehicle_steps
WHERE state IN ('moving', 'standing')
GROUP BY ALL
