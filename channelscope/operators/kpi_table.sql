WITH /*current_exports*/,
v AS (SELECT channel_id, count(DISTINCT content) AS n FROM data_content GROUP BY channel_id),
ct AS (SELECT channel_id, sum(n_views) AS v, sum(n_likes) AS l, avg(n_duration) AS d FROM data_content GROUP BY channel_id),
dt AS (SELECT channel_id, sum(n_subs) AS s FROM data_dates GROUP BY channel_id),
s AS (
  SELECT channel_id, sum(n_views) AS t,
         sum(CASE WHEN lower(subscription_status) LIKE '%sub%' AND lower(subscription_status) NOT LIKE '%not%'
                  THEN n_views END) AS s
  FROM data_subscriptions WHERE subscription_status IS NOT NULL GROUP BY channel_id
)
SELECT c.channel_id, coalesce(v.n, 0) AS total_videos,
       CAST(coalesce(ct.v, 0) AS BIGINT) AS total_views,
       CAST(coalesce(ct.l, 0) AS BIGINT) AS total_likes,
       ct.d AS avg_view_duration_sec,
       CAST(coalesce(dt.s, 0) AS DOUBLE) AS subs_total_gain,
       CASE WHEN s.t <> 0 THEN coalesce(s.s, 0) / s.t END AS subscribed_view_share
FROM channels c
LEFT JOIN v ON v.channel_id = c.channel_id
LEFT JOIN ct ON ct.channel_id = c.channel_id
LEFT JOIN dt ON dt.channel_id = c.channel_id
LEFT JOIN s ON s.channel_id = c.channel_id
