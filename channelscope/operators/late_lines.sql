WITH /*current_exports*/,
ranges AS (
  SELECT file_id, channel_id,
         try_cast(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS range_start,
         try_cast(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})', 2) AS DATE) AS range_end
  FROM export_files
  WHERE regexp_matches(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})')
),
all_lines AS (
  SELECT 'content' AS report, file_id, line_no, date FROM content_lines
  UNION ALL SELECT 'traffic', file_id, line_no, date FROM traffic_lines
  UNION ALL SELECT 'geography', file_id, line_no, date FROM geography_lines
  UNION ALL SELECT 'subscriptions', file_id, line_no, date FROM subscription_lines
  UNION ALL SELECT 'dates', file_id, line_no, date FROM daily_lines
)
SELECT a.report, r.channel_id, a.file_id, a.line_no, d.day AS date, r.range_start, r.range_end
FROM all_lines a
JOIN ranges r ON r.file_id = a.file_id
JOIN line_day d ON d.file_id = a.file_id AND d.t = a.date
WHERE d.day IS NOT NULL AND (d.day < r.range_start OR d.day > r.range_end)
