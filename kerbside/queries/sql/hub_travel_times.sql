WITH RECURSIVE links AS (
    SELECT source, destination, median(arrival_ms - departure_ms) AS length FROM segment_legs GROUP BY ALL
), best(agency, hub, stop_id, ms) USING KEY (agency, hub, stop_id) AS (
    SELECT agency, hub, hub, 0::DOUBLE FROM busiest_hubs
    UNION ALL
    SELECT b.agency, b.hub, destination, min(b.ms + length)
    FROM best b JOIN links ON source = b.stop_id
    LEFT JOIN recurring.best known ON known.agency = b.agency AND known.stop_id = destination
    WHERE known.ms IS NULL OR b.ms + length < known.ms
    GROUP BY ALL
)
SELECT agency, hub, stop_id, ms / 60000 AS minutes FROM best
