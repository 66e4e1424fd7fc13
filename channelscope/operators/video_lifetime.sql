WITH /*current_exports*/
SELECT channel_id, content AS video_id, min(day) AS first_day, max(day) AS last_day,
       count(*) AS lines, CAST(sum(n_views) AS BIGINT) AS views
FROM data_content WHERE content IS NOT NULL GROUP BY channel_id, content
