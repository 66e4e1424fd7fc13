WITH /*current_exports*/
SELECT file_id, line_no, content AS video_id, video_title AS title, n_views AS views, n_likes AS likes,
       n_duration AS avg_view_duration
FROM data_content
