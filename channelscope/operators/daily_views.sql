WITH /*current_exports*/
SELECT channel_id, day AS date, CAST(sum(n_views) AS DOUBLE) AS views
FROM data_dates
GROUP BY channel_id, day
ORDER BY channel_id, date
