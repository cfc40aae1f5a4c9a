WITH documents AS (
    SELECT doc_id, CASE WHEN json_valid(body) THEN body::JSON END AS routes FROM route_docs
), entries AS (
    SELECT doc_id, e.key AS route_id, arg_max_null(e.value, e.id) AS entry
    FROM documents, json_each(routes) e
    WHERE json_type(routes) = 'OBJECT'
    GROUP BY ALL
), members AS (
    SELECT doc_id, route_id, json_extract(entry, [
        '$.ag', '$.di', '$.f', '$.il', '$.isComplete', '$.l', '$.lu', '$.name', '$.poly', '$.rd', '$.rr', '$.seq',
        '$.sf', '$.sid', '$.so', '$.unactive', '$.o', '$.distance', '$.isFreeRide', '$.isLive', '$.mTicketEnabled',
        '$.routePassEnabled', '$.polyIndicesForStops', '$.fare.min', '$.fare.max']) AS found
    FROM entries
    WHERE json_type(entry, '$.seq') = 'ARRAY'
), texts AS (
    SELECT doc_id, route_id, [nullif(CASE json_type(v)
        WHEN 'BOOLEAN' THEN if(v = 'true', 'True', 'False')
        WHEN 'ARRAY' THEN array_to_string(json_extract_string(v, '$[*]'), ' ')
        ELSE json_extract_string(v, '$') END, '') FOR v IN found] AS t
    FROM members
)
SELECT doc_id, route_id, t[1] AS ag, t[2] AS di, t[3] AS f, t[4] AS il, t[5] AS iscomplete, t[6] AS l, t[7] AS lu,
       t[8] AS name, t[9] AS poly, t[10] AS rd, t[11] AS rr, t[12] AS seq, t[13] AS sf, t[14] AS sid, t[15] AS so,
       t[16] AS unactive, t[17] AS o, t[18] AS distance, t[19] AS isfreeride, t[20] AS islive, t[21] AS mticketenabled,
       t[22] AS routepassenabled, t[23] AS polyindicesforstops, t[24] AS fare_min, t[25] AS fare_max
FROM texts
