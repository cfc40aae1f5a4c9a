WITH releases AS (
    SELECT feed, max(doc_id) AS doc_id, row_number() OVER w AS release_no, epoch_ms(landed_at) AS from_ms,
           lead(epoch_ms(landed_at)) OVER w AS to_ms
    FROM route_docs
    WHERE doc_id IN (SELECT doc_id FROM routes_json_to_csv)
    GROUP BY feed, landed_at
    WINDOW w AS (PARTITION BY feed ORDER BY landed_at)
), held AS (
    SELECT *, release_no - row_number() OVER (PARTITION BY feed, route_id, seq ORDER BY release_no) AS run
    FROM routes_json_to_csv JOIN releases USING (doc_id)
)
SELECT feed, route_id, (row_number() OVER (PARTITION BY feed, route_id ORDER BY min(release_no)))::INT AS version, seq,
       min(from_ms) AS valid_from_ms, arg_max_null(to_ms, release_no) AS valid_to_ms
FROM held
GROUP BY feed, route_id, seq, run
