WITH /*current_exports*/,
ranked AS (
  SELECT channel_id, coalesce(content, '') AS video_id, coalesce(video_title, '') AS title, n_views AS views,
         row_number() OVER (PARTITION BY channel_id
                            ORDER BY n_views DESC NULLS LAST, coalesce(content, ''), coalesce(video_title, '')) AS rank
  FROM data_content
)
SELECT channel_id, CAST(rank AS INTEGER) AS rank, video_id, title, views FROM ranked WHERE rank <= 10
