WITH /*current_exports*/
SELECT f.file_id, f.format,
       CASE WHEN f.n_iso > 0 THEN f.n_iso WHEN f.n_mdy > 0 THEN f.n_mdy ELSE f.n_mon END AS parsed,
       f.lines - CASE WHEN f.n_iso > 0 THEN f.n_iso WHEN f.n_mdy > 0 THEN f.n_mdy ELSE f.n_mon END AS rejected
FROM file_fmt f JOIN cur c ON c.file_id = f.file_id AND c.report = 'dates'
WHERE f.file_id IN (SELECT file_id FROM daily_lines)
