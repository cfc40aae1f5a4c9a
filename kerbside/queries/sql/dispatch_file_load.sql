WITH lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
    FROM (SELECT file_id, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS parts
         FROM dispatch_files)
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
             FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM lines
), headers AS (
    SELECT file_id, line AS header, [lower(f) FOR f IN fields] AS names FROM split
    WHERE line_no = 1 AND list_has_all(names, ['userid.keyword: descending', 'sessionstarttime: descending',
                                               'sessionendtime: descending', 'routeid.keyword: descending'])
), texts AS (
    SELECT file_id, line_no, CASE WHEN len(fields) = len(names) THEN fields END AS good,
           good[list_position(names, 'userid.keyword: descending')] AS bus,
           good[list_position(names, 'sessionstarttime: descending')] AS opened,
           good[list_position(names, 'sessionendtime: descending')] AS closed,
           good[list_position(names, 'routeid.keyword: descending')] AS route,
           good[list_position(names, 'count')] AS records
    FROM split JOIN headers USING (file_id)
    WHERE line != '' AND line != header
)
SELECT file_id, line_no, if(good IS NULL, 'malformed', 'ok') AS status, nullif(bus, '') AS userid,
       as_integer(opened) AS sessionstarttime, as_integer(closed) AS sessionendtime, nullif(route, '') AS routeid,
       as_integer(records) AS count
FROM texts
