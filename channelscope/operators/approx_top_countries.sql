WITH /*current_exports*/,
sums AS (
  SELECT geography AS country, CAST(coalesce(sum(n_views), 0) AS BIGINT) AS views_approx
  FROM data_geography WHERE geography IS NOT NULL GROUP BY geography
)
SELECT CAST(row_number() OVER (ORDER BY views_approx DESC, country) AS INTEGER) AS rank, country, views_approx
FROM sums ORDER BY views_approx DESC, country LIMIT 10
