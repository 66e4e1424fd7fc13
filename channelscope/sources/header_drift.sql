WITH /*current_exports*/
SELECT c.report, f.header, count(*) AS files
FROM cur c JOIN export_files f ON f.file_id = c.file_id
GROUP BY c.report, f.header
