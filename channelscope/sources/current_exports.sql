-- Current exports and their readings, as DuckDB common table expressions.
-- Query reference SQL includes this text where it says /*current_exports*/.
-- It restates in plain SQL what sources/exports.py and functions/readings.py
-- compute, so the two can be compared on the same tables.
report_prefix(report, prefix_rank, prefix) AS (
  VALUES ('content', 1, 'Content_'),
         ('traffic', 1, 'Traffic Source_'),
         ('traffic', 2, 'Traffic Sources_'),
         ('geography', 1, 'Geography_'),
         ('subscriptions', 1, 'Subscription_'),
         ('subscriptions', 2, 'Subscription Status_'),
         ('dates', 1, 'Date_')
),
classified AS (
  SELECT f.*, p.report, p.prefix, p.prefix_rank
  FROM export_files f
  LEFT JOIN report_prefix p ON starts_with(lower(f.folder), lower(p.prefix))
),
chosen_ranked AS (
  SELECT channel_id, report, folder, prefix,
         row_number() OVER (PARTITION BY channel_id, report ORDER BY prefix_rank, folder) AS rn
  FROM classified
  WHERE channel_id IS NOT NULL AND report IS NOT NULL
),
chosen_counts AS (
  SELECT channel_id, report, count(DISTINCT folder) AS candidates
  FROM classified
  WHERE channel_id IS NOT NULL AND report IS NOT NULL
  GROUP BY channel_id, report
),
chosen AS (
  SELECT r.channel_id, r.report, r.folder, r.prefix, n.candidates
  FROM chosen_ranked r JOIN chosen_counts n ON n.channel_id = r.channel_id AND n.report = r.report
  WHERE r.rn = 1
),
latest_ranked AS (
  SELECT folder, file_id, file_name, modified_at,
         count(*) OVER (PARTITION BY folder) AS files,
         row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, file_name DESC, file_id DESC) AS rn
  FROM export_files
),
latest AS (
  SELECT folder, files, file_id, file_name, modified_at FROM latest_ranked WHERE rn = 1
),
cur AS (
  SELECT c.channel_id, c.report, c.folder, c.prefix, l.file_id, l.file_name, l.modified_at
  FROM chosen c JOIN latest l ON l.folder = c.folder
),
all_dates AS (
  SELECT file_id, date AS t FROM content_lines
  UNION ALL SELECT file_id, date FROM traffic_lines
  UNION ALL SELECT file_id, date FROM geography_lines
  UNION ALL SELECT file_id, date FROM subscription_lines
  UNION ALL SELECT file_id, date FROM daily_lines
),
date_stripped AS (
  SELECT t, regexp_replace(t, '^\s+|\s+$', '', 'g') AS s
  FROM (SELECT DISTINCT t FROM all_dates WHERE t IS NOT NULL)
),
date_cand AS (
  SELECT t,
    CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(s AS DATE) END AS d_iso,
    CASE WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_cast(regexp_extract(s, '/([0-9]{4})$', 1) || '-'
                       || lpad(regexp_extract(s, '^([0-9]{1,2})/', 1), 2, '0') || '-'
                       || lpad(regexp_extract(s, '/([0-9]{1,2})/', 1), 2, '0') AS DATE) END AS d_mdy,
    CASE WHEN regexp_full_match(s, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}')
         THEN try_cast(regexp_extract(s, '([0-9]{4})$', 1) || '-'
                       || lpad(CAST(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
                                                  substr(s, 1, 3)) AS VARCHAR), 2, '0') || '-'
                       || lpad(regexp_extract(s, ' ([0-9]{1,2}),', 1), 2, '0') AS DATE) END AS d_mon
  FROM date_stripped
),
file_fmt AS (
  SELECT a.file_id,
         count(*) AS lines,
         count(c.d_iso) AS n_iso, count(c.d_mdy) AS n_mdy, count(c.d_mon) AS n_mon,
         CASE WHEN count(c.d_iso) > 0 THEN 'yyyy-MM-dd'
              WHEN count(c.d_mdy) > 0 THEN 'M/d/yyyy'
              WHEN count(c.d_mon) > 0 THEN 'MMM d, yyyy' END AS format
  FROM all_dates a LEFT JOIN date_cand c ON c.t = a.t
  GROUP BY a.file_id
),
line_day AS (
  SELECT f.file_id, c.t,
         CASE f.format WHEN 'yyyy-MM-dd' THEN c.d_iso WHEN 'M/d/yyyy' THEN c.d_mdy
                       WHEN 'MMM d, yyyy' THEN c.d_mon END AS day
  FROM file_fmt f JOIN (SELECT DISTINCT file_id, t FROM all_dates WHERE t IS NOT NULL) a ON a.file_id = f.file_id
  JOIN date_cand c ON c.t = a.t
),
read_content AS (
  SELECT l.*, c.channel_id, c.folder, d.day,
         CASE WHEN regexp_full_match(regexp_replace(l.views_from_playlist, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.0*)?')
              THEN try_cast(regexp_extract(regexp_replace(l.views_from_playlist, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)', 1) AS BIGINT) END AS n_views,
         CASE WHEN regexp_full_match(regexp_replace(l.likes, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.0*)?')
              THEN try_cast(regexp_extract(regexp_replace(l.likes, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)', 1) AS BIGINT) END AS n_likes,
         CASE WHEN regexp_full_match(regexp_replace(l.duration, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
              THEN try_cast(regexp_replace(l.duration, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS n_duration
  FROM content_lines l
  JOIN cur c ON c.file_id = l.file_id AND c.report = 'content'
  LEFT JOIN line_day d ON d.file_id = l.file_id AND d.t = l.date
),
read_traffic AS (
  SELECT l.*, c.channel_id, c.folder, d.day,
         CASE WHEN regexp_full_match(regexp_replace(l.views, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.0*)?')
              THEN try_cast(regexp_extract(regexp_replace(l.views, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)', 1) AS BIGINT) END AS n_views
  FROM traffic_lines l
  JOIN cur c ON c.file_id = l.file_id AND c.report = 'traffic'
  LEFT JOIN line_day d ON d.file_id = l.file_id AND d.t = l.date
),
read_geography AS (
  SELECT l.*, c.channel_id, c.folder, d.day,
         CASE WHEN regexp_full_match(regexp_replace(l.views, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.0*)?')
              THEN try_cast(regexp_extract(regexp_replace(l.views, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)', 1) AS BIGINT) END AS n_views
  FROM geography_lines l
  JOIN cur c ON c.file_id = l.file_id AND c.report = 'geography'
  LEFT JOIN line_day d ON d.file_id = l.file_id AND d.t = l.date
),
read_subscriptions AS (
  SELECT l.*, c.channel_id, c.folder, d.day,
         CASE WHEN regexp_full_match(regexp_replace(l.views, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.0*)?')
              THEN try_cast(regexp_extract(regexp_replace(l.views, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)', 1) AS BIGINT) END AS n_views
  FROM subscription_lines l
  JOIN cur c ON c.file_id = l.file_id AND c.report = 'subscriptions'
  LEFT JOIN line_day d ON d.file_id = l.file_id AND d.t = l.date
),
read_dates AS (
  SELECT l.*, c.channel_id, c.folder, d.day,
         CASE WHEN regexp_full_match(regexp_replace(l.views, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.0*)?')
              THEN try_cast(regexp_extract(regexp_replace(l.views, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)', 1) AS BIGINT) END AS n_views,
         CASE WHEN regexp_full_match(regexp_replace(l.subscribers_gained, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
              THEN try_cast(regexp_replace(l.subscribers_gained, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS n_subs
  FROM daily_lines l
  JOIN cur c ON c.file_id = l.file_id AND c.report = 'dates'
  LEFT JOIN line_day d ON d.file_id = l.file_id AND d.t = l.date
),
data_content AS (SELECT * FROM read_content WHERE day IS NOT NULL),
data_traffic AS (SELECT * FROM read_traffic WHERE day IS NOT NULL),
data_geography AS (SELECT * FROM read_geography WHERE day IS NOT NULL),
data_subscriptions AS (SELECT * FROM read_subscriptions WHERE day IS NOT NULL),
data_dates AS (SELECT * FROM read_dates WHERE day IS NOT NULL)
