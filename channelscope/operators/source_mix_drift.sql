WITH /*current_exports*/,
files AS (
  SELECT c.channel_id, f.file_id, f.file_name, f.modified_at
  FROM export_files f JOIN chosen c ON c.folder = f.folder AND c.report = 'traffic'
),
counts AS (
  SELECT l.file_id, l.traffic_source, CAST(coalesce(sum(
           CASE WHEN regexp_full_match(regexp_replace(l.views, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.0*)?')
                THEN CAST(regexp_extract(l.views, '(-?[0-9]+)', 1) AS BIGINT) END), 0) AS BIGINT) AS n
  FROM traffic_lines l JOIN line_day d ON d.file_id = l.file_id AND d.t = l.date
  WHERE d.day IS NOT NULL AND l.traffic_source IS NOT NULL GROUP BY l.file_id, l.traffic_source
),
shares AS (
  SELECT file_id, traffic_source, n / coalesce(nullif(sum(n) OVER (PARTITION BY file_id), 0), 1) AS share FROM counts
),
steps AS (
  SELECT channel_id, file_id,
         lag(file_id) OVER (PARTITION BY channel_id ORDER BY modified_at, file_name, file_id) AS previous_file_id
  FROM files WHERE file_id IN (SELECT file_id FROM counts)
),
labels AS (
  SELECT DISTINCT s.channel_id, s.file_id, s.previous_file_id, x.traffic_source
  FROM steps s JOIN shares x ON x.file_id = s.file_id OR x.file_id = s.previous_file_id
  WHERE s.previous_file_id IS NOT NULL
)
SELECT l.channel_id, l.file_id, l.previous_file_id, l.traffic_source,
       coalesce(p.share, 0) AS previous_share, coalesce(c.share, 0) AS share,
       coalesce(c.share, 0) - coalesce(p.share, 0) AS change
FROM labels l
LEFT JOIN shares c ON c.file_id = l.file_id AND c.traffic_source = l.traffic_source
LEFT JOIN shares p ON p.file_id = l.previous_file_id AND p.traffic_source = l.traffic_source
