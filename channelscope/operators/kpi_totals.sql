WITH /*current_exports*/,
ct AS (SELECT channel_id, sum(n_views) AS v, sum(n_likes) AS l FROM data_content GROUP BY channel_id),
dt AS (SELECT channel_id, sum(n_subs) AS s FROM data_dates GROUP BY channel_id)
SELECT c.channel_id, CAST(coalesce(ct.v, 0) AS BIGINT) AS total_views,
       CAST(coalesce(ct.l, 0) AS BIGINT) AS total_likes,
       CAST(coalesce(dt.s, 0) AS DOUBLE) AS subs_total_gain
FROM channels c LEFT JOIN ct ON ct.channel_id = c.channel_id LEFT JOIN dt ON dt.channel_id = c.channel_id
