SELECT stop_id, if(doc_id IS NULL, s.name, p.name) AS name, if(doc_id IS NULL, s.lat_stop, p.lat) AS lat_stop,
       if(doc_id IS NULL, s.lon_stop, p.lon) AS lon_stop, doc_id AS last_doc_id,
       CASE WHEN doc_id IS NULL THEN 'unchanged'
            WHEN s.stop_id IS NULL THEN 'added'
            WHEN p.lat IS DISTINCT FROM s.lat_stop OR p.lon IS DISTINCT FROM s.lon_stop THEN 'moved'
            WHEN p.name IS DISTINCT FROM s.name THEN 'renamed' ELSE 'unchanged' END AS change
FROM stop_ingest s FULL JOIN latest_published_stops p USING (stop_id)
