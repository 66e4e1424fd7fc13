WITH /*current_exports*/
SELECT folder, files, file_id, file_name, modified_at FROM latest
