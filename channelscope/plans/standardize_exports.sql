WITH /*current_exports*/
SELECT channel_id, day AS date, n_views AS views, coalesce(n_subs, 0.0) AS subs_gained, folder AS source
FROM data_dates
