WITH /*current_exports*/,
published_texts AS (
  SELECT channel_id, content, day, n_views, regexp_replace(video_publish_time, '^\s+|\s+$', '', 'g') AS p
  FROM data_content WHERE content IS NOT NULL
),
videos AS (
  SELECT channel_id, content,
         min(CASE WHEN regexp_full_match(p, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}')
                  THEN CAST(try_strptime(p, '%b %d, %Y') AS DATE) END) AS published
  FROM published_texts GROUP BY channel_id, content
),
covered AS (
  SELECT v.channel_id, v.content, count(DISTINCT d.day) AS covered_days
  FROM videos v JOIN data_content d ON d.channel_id = v.channel_id AND d.day - v.published BETWEEN 0 AND 27
  GROUP BY v.channel_id, v.content
)
SELECT v.channel_id, v.content AS video_id, v.published,
       CAST(coalesce(sum(l.n_views) FILTER (l.day - v.published BETWEEN 0 AND 6), 0) AS BIGINT) AS views_7d,
       CAST(coalesce(sum(l.n_views) FILTER (l.day - v.published BETWEEN 0 AND 27), 0) AS BIGINT) AS views_28d,
       any_value(c.covered_days) AS covered_days
FROM videos v JOIN covered c USING (channel_id, content) JOIN published_texts l USING (channel_id, content)
GROUP BY v.channel_id, v.content, v.published
