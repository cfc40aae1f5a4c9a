WITH spellings AS (
    SELECT id, upper(regexp_replace(id, '[^\p{L}\p{N}]', '', 'g')) AS plate, count(ping) AS pings,
           count(*) - count(ping) AS sessions
    FROM (SELECT vehicle_no AS id, 1 AS ping FROM gps_ingest UNION ALL SELECT userid, NULL FROM dispatch_ingest)
    GROUP BY id
)
SELECT id, first_value(id) OVER (PARTITION BY plate ORDER BY pings DESC, sessions DESC, id) AS likely_id,
       pings, sessions
FROM spellings
WHERE plate != ''
QUALIFY id != likely_id
