SELECT route_id, stops[i] AS source, stops[i + 1] AS destination, i::INT AS seq_no
FROM (SELECT route_id, string_split(seq, ' ') AS stops, unnest(range(1, len(stops))) AS i FROM route_raw)
