WITH /*current_exports*/,
sums AS (
  SELECT channel_id, geography AS country, CAST(coalesce(sum(n_views), 0) AS BIGINT) AS views
  FROM data_geography WHERE geography IS NOT NULL GROUP BY channel_id, geography
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY views DESC, country) AS rn FROM sums),
lead AS (SELECT channel_id, country AS leader FROM ranked WHERE rn = 1)
SELECT s.channel_id, s.country, s.views, lower(s.country) = lower(lead.leader) AS is_leader
FROM sums s JOIN lead ON lead.channel_id = s.channel_id
