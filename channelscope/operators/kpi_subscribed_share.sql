WITH /*current_exports*/,
s AS (
  SELECT channel_id, sum(n_views) AS t,
         sum(CASE WHEN lower(subscription_status) LIKE '%sub%' AND lower(subscription_status) NOT LIKE '%not%'
                  THEN n_views END) AS s
  FROM data_subscriptions WHERE subscription_status IS NOT NULL GROUP BY channel_id
)
SELECT c.channel_id, CASE WHEN s.t <> 0 THEN coalesce(s.s, 0) / s.t END AS subscribed_view_share
FROM channels c LEFT JOIN s ON s.channel_id = c.channel_id
