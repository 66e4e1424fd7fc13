WITH /*current_exports*/
SELECT channel_id, day AS date, sum(n_subs) AS subs_gained
FROM data_dates
GROUP BY channel_id, day
ORDER BY channel_id, date
