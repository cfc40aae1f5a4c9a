SELECT stop_id, hour(epoch_ms(arrival_ms))::INT AS hour_of_day, count(*) AS calls,
       count(*) FILTER (pings = 1) AS single_ping_calls, avg((departure_ms - arrival_ms) / 1000) AS mean_seconds,
       max((departure_ms - arrival_ms) / 1000) AS max_seconds
FROM stop_calls ANTI JOIN (SELECT * FROM numbered_stops WHERE stop_no IN (1, last_no)) USING (route_id, stop_id)
GROUP BY ALL
