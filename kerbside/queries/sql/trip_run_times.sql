WITH trips AS (
    SELECT userid, sessionstarttime, route_id, count(*)::INT AS route_stops, count(seen_no)::INT AS observed_stops,
           min(seen_no) AS first_stop_no, max(seen_no) AS last_stop_no,
           arg_max(arrival_ms, seen_no) - arg_min(departure_ms, seen_no) AS ms
    FROM (SELECT *, CASE WHEN basis = 'observed' THEN stop_no END AS seen_no FROM trip_stop_times)
    GROUP BY ALL
)
SELECT * EXCLUDE (ms), CASE WHEN ms > 0 THEN ms / 60000 END AS run_minutes,
       ms > 0 AND first_stop_no = 1 AND last_stop_no = route_stops AS complete
FROM trips
WHERE observed_stops >= 2
