SELECT traffic_source, regexp_replace(lower(traffic_source), '[^a-z0-9]+', '', 'g') AS key
FROM (SELECT DISTINCT traffic_source FROM traffic_lines WHERE traffic_source IS NOT NULL)
