SELECT userid, sessionstarttime, route_id, stop_id, arrival_ms, departure_ms
FROM dispatch_session_upsert
JOIN stop_calls ON userid = vehicle_no AND routeid = route_id
               AND arrival_ms <= sessionendtime AND departure_ms >= sessionstarttime
