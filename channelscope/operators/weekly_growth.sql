WITH /*current_exports*/,
weeks AS (
  SELECT channel_id, CAST(date_trunc('week', day) AS DATE) AS week_start,
         CAST(sum(n_views) AS BIGINT) AS views, count(*) AS lines
  FROM data_dates GROUP BY channel_id, CAST(date_trunc('week', day) AS DATE)
)
SELECT w.channel_id, w.week_start, w.lines, w.views, p.views AS prev_views,
       w.views - p.views AS change,
       CASE WHEN p.views <> 0 THEN (w.views - p.views) / p.views END AS pct_change
FROM weeks w LEFT JOIN weeks p ON p.channel_id = w.channel_id AND p.week_start + 7 = w.week_start
