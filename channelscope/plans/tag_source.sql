WITH /*current_exports*/
SELECT 'content' AS report, file_id, line_no, folder AS source FROM read_content
UNION ALL SELECT 'traffic', file_id, line_no, folder FROM read_traffic
UNION ALL SELECT 'geography', file_id, line_no, folder FROM read_geography
UNION ALL SELECT 'subscriptions', file_id, line_no, folder FROM read_subscriptions
UNION ALL SELECT 'dates', file_id, line_no, folder FROM read_dates
