SELECT route_id, nullif(ag, '') AS agency, unnest(stops) AS stop_id, generate_subscripts(stops, 1)::INT AS stop_no,
       len(stops) AS last_no
FROM (SELECT *, [s FOR s IN string_split(seq, ' ') IF s != ''] AS stops FROM route_raw)
