WITH /*current_exports*/,
labelled AS (
  SELECT channel_id, 'source' AS dimension, traffic_source AS label, day, n_views FROM data_traffic
  UNION ALL SELECT channel_id, 'country', geography, day, n_views FROM data_geography
  UNION ALL SELECT channel_id, 'title', video_title, day, n_views FROM data_content
  UNION ALL SELECT channel_id, 'audience', subscription_status, day, n_views FROM data_subscriptions
),
aged AS (
  SELECT *, max(day) OVER (PARTITION BY channel_id, dimension) - day AS age FROM labelled
),
periods AS (
  SELECT channel_id, dimension, label,
         CAST(coalesce(sum(n_views) FILTER (age < 28), 0) AS BIGINT) AS views,
         CAST(coalesce(sum(n_views) FILTER (age >= 28), 0) AS BIGINT) AS previous_views
  FROM aged WHERE age < 56 GROUP BY channel_id, dimension, label
)
SELECT *, views - previous_views AS change FROM periods
