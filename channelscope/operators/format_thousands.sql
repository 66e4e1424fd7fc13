WITH /*current_exports*/,
ma AS (
  SELECT avg(n_views) OVER (PARTITION BY channel_id ORDER BY day, line_no, file_id, n_views
                            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS x
  FROM data_dates WHERE n_views IS NOT NULL
)
SELECT x,
       CASE WHEN x >= 1000 THEN format('{:,.0f}', x)
            WHEN x = floor(x) THEN CAST(CAST(x AS BIGINT) AS VARCHAR)
            ELSE format('{:,.1f}', x) END AS text
FROM (SELECT DISTINCT x FROM ma)
