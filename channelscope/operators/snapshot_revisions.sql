WITH /*current_exports*/,
files AS (
  SELECT f.file_id, ch.channel_id, ch.folder, f.file_id = c.file_id AS is_current
  FROM export_files f
  JOIN chosen ch ON ch.folder = f.folder AND ch.report = 'dates'
  JOIN cur c ON c.folder = ch.folder AND c.report = 'dates' AND c.channel_id = ch.channel_id
),
sums AS (
  SELECT fl.channel_id, fl.folder, l.file_id, fl.is_current, d.day,
         CAST(sum(CASE WHEN regexp_full_match(regexp_replace(l.views, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.0*)?')
                       THEN try_cast(regexp_extract(regexp_replace(l.views, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)', 1) AS BIGINT) END) AS BIGINT) AS views
  FROM daily_lines l JOIN files fl ON fl.file_id = l.file_id
  JOIN line_day d ON d.file_id = l.file_id AND d.t = l.date
  WHERE d.day IS NOT NULL
  GROUP BY ALL
)
SELECT o.channel_id, o.file_id, o.day AS date, o.views AS old_views, n.views AS new_views
FROM sums o JOIN sums n ON n.folder = o.folder AND n.day = o.day AND n.is_current
WHERE NOT o.is_current AND o.views IS DISTINCT FROM n.views
