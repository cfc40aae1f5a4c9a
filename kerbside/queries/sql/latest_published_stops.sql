SELECT stop_id, name, lat, lon, doc_id FROM stops_json_to_csv JOIN stop_docs USING (doc_id)
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY landed_at DESC, doc_id DESC) = 1
