WITH /*current_exports*/,
last AS (
  SELECT file_id, max(day) AS last_date FROM (
    SELECT file_id, day FROM read_content UNION ALL SELECT file_id, day FROM read_traffic
    UNION ALL SELECT file_id, day FROM read_geography UNION ALL SELECT file_id, day FROM read_subscriptions
    UNION ALL SELECT file_id, day FROM read_dates)
  GROUP BY file_id
)
SELECT c.channel_id, c.report, c.modified_at, l.last_date,
       CAST(CAST(timezone('UTC', c.modified_at) AS DATE) - l.last_date AS INTEGER) AS lag_days
FROM cur c LEFT JOIN last l ON l.file_id = c.file_id
