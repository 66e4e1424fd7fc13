WITH /*current_exports*/,
words AS (
  SELECT channel_id, content, n_views,
         unnest(list_distinct(regexp_extract_all(lower(video_title), '[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*'))) AS word
  FROM data_content WHERE content IS NOT NULL AND video_title IS NOT NULL
)
SELECT channel_id, word, count(DISTINCT content) AS videos,
       CAST(coalesce(sum(n_views), 0) AS BIGINT) AS views,
       coalesce(sum(n_views), 0) / count(DISTINCT content) AS views_per_video
FROM words GROUP BY channel_id, word
