SELECT *, EXISTS (SELECT 1 FROM dispatch_session_upsert
                  WHERE userid = vehicle_no AND end_ms BETWEEN sessionstarttime AND sessionendtime) AS in_service
FROM vehicle_steps
