WITH /*current_exports*/
SELECT channel_id, report, folder, prefix, candidates FROM chosen
