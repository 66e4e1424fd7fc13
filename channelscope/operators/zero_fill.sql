WITH /*current_exports*/
SELECT file_id, line_no, coalesce(n_subs, 0.0) AS subs_gained FROM data_dates
