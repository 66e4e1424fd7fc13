SELECT file_id, CAST(generate_subscripts(string_split(header, ','), 1) AS INTEGER) AS position,
       unnest(string_split(header, ',')) AS name
FROM export_files
