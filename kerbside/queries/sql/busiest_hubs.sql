SELECT ag AS agency, source AS hub FROM segment_legs JOIN route_raw USING (route_id)
WHERE ag != ''
GROUP BY ag, source
QUALIFY row_number() OVER (PARTITION BY ag ORDER BY count(*) DESC, source) = 1
