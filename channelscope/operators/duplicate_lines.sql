SELECT 'content' AS report, file_id, line_no, copies FROM (
  SELECT *, count(*) AS copies FROM content_lines GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'traffic', file_id, line_no, copies FROM (
  SELECT *, count(*) AS copies FROM traffic_lines GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'geography', file_id, line_no, copies FROM (
  SELECT *, count(*) AS copies FROM geography_lines GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'subscriptions', file_id, line_no, copies FROM (
  SELECT *, count(*) AS copies FROM subscription_lines GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'dates', file_id, line_no, copies FROM (
  SELECT *, count(*) AS copies FROM daily_lines GROUP BY ALL HAVING count(*) > 1)
