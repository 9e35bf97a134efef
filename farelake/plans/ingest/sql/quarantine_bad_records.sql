SELECT file_path, line_no, line_text, reason FROM {{ csv_records }} WHERE dataset <> 'zones' AND reason IS NOT NULL
