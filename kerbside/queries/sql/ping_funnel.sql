WITH marked AS (
    SELECT landed_at, distance,
           vehicle_no IS NOT NULL AND "timestamp" IS NOT NULL
               AND abs(latitude) <= 90 AND abs(longitude) <= 180 AS whole,
           EXISTS (SELECT 1 FROM dispatch_ingest
                   WHERE userid = vehicle_no AND "timestamp" BETWEEN sessionstarttime AND sessionendtime) AS held
    FROM landed_pings LEFT JOIN nearest_stops USING (latitude, longitude)
)
SELECT landed_at::DATE AS landing_date, count(*) AS pings, count(*) FILTER (whole) AS readable,
       count(*) FILTER (whole AND held) AS in_session, count(*) FILTER (whole AND held AND distance < 0.03) AS at_stop
FROM marked
GROUP BY ALL
