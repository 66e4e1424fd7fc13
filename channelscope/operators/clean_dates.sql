WITH /*current_exports*/
SELECT r.file_id, r.line_no, c.d_iso AS date
FROM read_dates r JOIN date_cand c ON c.t = r.date
WHERE c.d_iso IS NOT NULL
