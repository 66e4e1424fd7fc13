WITH /*current_exports*/,
v AS (SELECT channel_id, count(DISTINCT content) AS n FROM data_content GROUP BY channel_id)
SELECT c.channel_id, coalesce(v.n, 0) AS total_videos
FROM channels c LEFT JOIN v ON v.channel_id = c.channel_id
