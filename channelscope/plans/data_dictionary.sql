WITH /*current_exports*/,
cells AS (
  SELECT 'content' AS table_name, c.column_name, c.v
  FROM read_content, LATERAL (VALUES ('date', date), ('content', content), ('video_title', video_title),
       ('video_publish_time', video_publish_time), ('duration', duration),
       ('views_from_playlist', views_from_playlist), ('likes', likes)) AS c(column_name, v)
  UNION ALL
  SELECT 'traffic', c.column_name, c.v
  FROM read_traffic, LATERAL (VALUES ('date', date), ('traffic_source', traffic_source), ('views', views)) AS c(column_name, v)
  UNION ALL
  SELECT 'geography', c.column_name, c.v
  FROM read_geography, LATERAL (VALUES ('date', date), ('geography', geography), ('views', views)) AS c(column_name, v)
  UNION ALL
  SELECT 'subscriptions', c.column_name, c.v
  FROM read_subscriptions, LATERAL (VALUES ('date', date), ('subscription_status', subscription_status), ('views', views)) AS c(column_name, v)
  UNION ALL
  SELECT 'dates', c.column_name, c.v
  FROM read_dates, LATERAL (VALUES ('date', date), ('views', views), ('watch_time_hours', watch_time_hours),
       ('average_view_duration', average_view_duration), ('average_percentage_viewed', average_percentage_viewed),
       ('impressions_ctr', impressions_ctr), ('unique_viewers', unique_viewers), ('playlist_saves', playlist_saves),
       ('subscribers_gained', subscribers_gained)) AS c(column_name, v)
),
stats AS (
  SELECT table_name, column_name, count(*) AS n, count(v) AS nn,
         count(*) FILTER (WHERE regexp_full_match(v, '-?[0-9]+')) AS n_int,
         count(*) FILTER (WHERE regexp_full_match(regexp_replace(v, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')) AS n_dec,
         count(*) FILTER (WHERE v IN ('True', 'False')) AS n_bool
  FROM cells GROUP BY table_name, column_name
)
SELECT table_name, column_name,
       CASE WHEN nn = n AND n_int = n THEN 'int64'
            WHEN n_dec = nn THEN 'float64'
            WHEN nn = n AND n_bool = n THEN 'bool'
            ELSE 'object' END AS dtype,
       '' AS description
FROM stats
