WITH /*current_exports*/
SELECT channel_id, content AS video_id, day AS date,
       CAST(sum(n_views) AS BIGINT) AS views, count(*) AS lines
FROM data_content
GROUP BY channel_id, content, day
