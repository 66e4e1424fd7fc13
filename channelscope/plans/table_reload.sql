WITH /*current_exports*/
SELECT 'content' AS table_name, count(*) AS rows FROM data_content
UNION ALL SELECT 'traffic', count(*) FROM data_traffic
UNION ALL SELECT 'geography', count(*) FROM data_geography
UNION ALL SELECT 'subscriptions', count(*) FROM data_subscriptions
UNION ALL SELECT 'dates', count(*) FROM data_dates
