WITH records AS {{ csv_records }}
SELECT * EXCLUDE (file_path, line_no, period)
FROM {{ yellow_from_records }}
WHERE period BETWEEN '2019-01' AND '2021-07'
