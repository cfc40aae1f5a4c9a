WITH documents AS (
    SELECT doc_id, CASE WHEN json_valid(body) THEN body::JSON END AS root FROM stop_docs
), catalogues AS (
    SELECT doc_id, json_extract(root, if(json_array_length(root) = 1, '$[0].BUS', '$.BUS')) AS stops FROM documents
), entries AS (
    SELECT doc_id, e.key AS stop_id, arg_max_null(e.value, e.id) AS entry
    FROM catalogues, json_each(stops) e
    WHERE json_type(stops) = 'OBJECT'
    GROUP BY ALL
)
SELECT doc_id, stop_id, nullif(entry->>'name', '') AS name, as_decimal(entry->>'lat') AS lat,
       as_decimal(entry->>'lon') AS lon
FROM entries
