WITH RECURSIVE touching AS (
    SELECT DISTINCT a.route_id AS near, b.route_id AS far FROM numbered_stops a JOIN numbered_stops b USING (stop_id)
), reached AS (
    SELECT route_id, min(stop_id) AS label FROM numbered_stops GROUP BY ALL
    UNION
    SELECT far, label FROM reached JOIN touching ON near = route_id
), labelled AS (
    SELECT route_id, min(label) AS label FROM reached GROUP BY ALL
), members AS (
    SELECT DISTINCT stop_id, coalesce(label, stop_id) AS component_id
    FROM numbered_stops JOIN labelled USING (route_id) FULL JOIN stop_raw USING (stop_id)
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_stops,
       (SELECT count(*) FROM labelled WHERE label = component_id) AS component_routes
FROM members
