SELECT row_number() OVER (ORDER BY file_path, line_no) - 1 AS index, file_path, line_no
FROM {{ csv_records }}
WHERE dataset = 'green' AND reason IS NULL
