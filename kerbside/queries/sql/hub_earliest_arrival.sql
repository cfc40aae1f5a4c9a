WITH RECURSIVE dated AS (
    SELECT *, epoch_ms(departure_ms)::DATE AS service_date FROM call_rides
), best(agency, service_date, hub, stop_id, arrival_ms) USING KEY (agency, service_date, hub, stop_id) AS (
    SELECT DISTINCT agency, service_date, hub, hub, epoch_ms(service_date + INTERVAL 7 HOUR)
    FROM busiest_hubs JOIN dated ON source = hub
    UNION ALL
    SELECT b.agency, b.service_date, b.hub, destination, min(r.arrival_ms)
    FROM best b JOIN dated r ON source = b.stop_id AND r.service_date = b.service_date AND departure_ms >= b.arrival_ms
    LEFT JOIN recurring.best known
           ON known.agency = b.agency AND known.service_date = b.service_date AND known.stop_id = destination
    WHERE known.arrival_ms IS NULL OR r.arrival_ms < known.arrival_ms
    GROUP BY ALL
)
SELECT * FROM best
