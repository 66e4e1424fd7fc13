SELECT 'traffic_source' AS kind, traffic_source AS value, coalesce(traffic_source, 'Unknown') AS label
FROM (SELECT DISTINCT traffic_source FROM traffic_lines)
UNION ALL SELECT 'video_id', content, coalesce(content, '') FROM (SELECT DISTINCT content FROM content_lines)
UNION ALL SELECT 'title', video_title, coalesce(video_title, '') FROM (SELECT DISTINCT video_title FROM content_lines)
