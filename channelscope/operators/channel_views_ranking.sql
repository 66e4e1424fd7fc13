WITH /*current_exports*/,
ct AS (SELECT channel_id, sum(n_views) AS v FROM data_content GROUP BY channel_id),
tot AS (
  SELECT c.channel_id, CAST(coalesce(ct.v, 0) AS BIGINT) AS total_views
  FROM channels c LEFT JOIN ct ON ct.channel_id = c.channel_id
)
SELECT channel_id, total_views, row_number() OVER (ORDER BY total_views DESC, channel_id) AS rank FROM tot
