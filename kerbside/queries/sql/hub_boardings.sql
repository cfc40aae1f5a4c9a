WITH RECURSIVE hubs AS (
    SELECT agency, stop_id AS hub FROM numbered_stops
    WHERE agency IS NOT NULL
    GROUP BY agency, stop_id
    QUALIFY row_number() OVER (PARTITION BY agency ORDER BY count(DISTINCT route_id) DESC, stop_id) = 1
), links AS (
    SELECT DISTINCT a.stop_id AS source, b.stop_id AS destination
    FROM numbered_stops a JOIN numbered_stops b USING (route_id)
    WHERE a.stop_no < b.stop_no
), best(agency, hub, stop_id, boardings) USING KEY (agency, hub, stop_id) AS (
    SELECT agency, hub, hub, 0 FROM hubs
    UNION ALL
    SELECT DISTINCT b.agency, b.hub, destination, b.boardings + 1
    FROM best b JOIN links ON source = b.stop_id
    ANTI JOIN recurring.best known ON known.agency = b.agency AND known.stop_id = destination
)
SELECT * FROM best
