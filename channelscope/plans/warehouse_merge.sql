WITH /*current_exports*/,
files AS (
  SELECT f.file_id, f.modified_at, f.file_name, ch.channel_id
  FROM export_files f JOIN chosen ch ON ch.folder = f.folder AND ch.report = 'geography'
),
lines AS (
  SELECT fl.channel_id, d.day, g.geography AS country, g.file_id, fl.modified_at, fl.file_name,
         CASE WHEN regexp_full_match(regexp_replace(g.views, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.0*)?')
              THEN try_cast(regexp_extract(regexp_replace(g.views, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)', 1) AS BIGINT) END AS v
  FROM geography_lines g JOIN files fl ON fl.file_id = g.file_id
  JOIN line_day d ON d.file_id = g.file_id AND d.t = g.date
  WHERE d.day IS NOT NULL
),
per_file AS (
  SELECT channel_id, day, country, file_id, modified_at, file_name, CAST(sum(v) AS BIGINT) AS views
  FROM lines GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel_id, day, country
                               ORDER BY modified_at DESC, file_name DESC, file_id DESC) AS rn
  FROM per_file
)
SELECT channel_id, day AS date, country, views, file_id FROM ranked WHERE rn = 1
