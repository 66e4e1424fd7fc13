WITH /*current_exports*/,
owners AS (
  SELECT channel_id, unnest(['content', 'traffic', 'geography', 'subscriptions', 'dates']) AS report
  FROM (SELECT DISTINCT channel_id FROM export_files WHERE channel_id IS NOT NULL)
),
line_counts AS (
  SELECT channel_id, 'content' AS report, count(*) AS n, count(day) AS d FROM read_content GROUP BY channel_id
  UNION ALL SELECT channel_id, 'traffic', count(*), count(day) FROM read_traffic GROUP BY channel_id
  UNION ALL SELECT channel_id, 'geography', count(*), count(day) FROM read_geography GROUP BY channel_id
  UNION ALL SELECT channel_id, 'subscriptions', count(*), count(day) FROM read_subscriptions GROUP BY channel_id
  UNION ALL SELECT channel_id, 'dates', count(*), count(day) FROM read_dates GROUP BY channel_id
)
SELECT o.channel_id, o.report, c.folder, c.file_name,
       CASE WHEN c.folder IS NULL THEN 'WARN' ELSE 'OK' END AS status,
       coalesce(n.n, 0) AS lines, coalesce(n.d, 0) AS data_lines
FROM owners o
LEFT JOIN cur c ON c.channel_id = o.channel_id AND c.report = o.report
LEFT JOIN line_counts n ON n.channel_id = o.channel_id AND n.report = o.report
