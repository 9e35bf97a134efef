WITH files AS (
    SELECT file_path, count(*) - 1 AS records, max(len(header))::INT AS width,
           CASE WHEN file_path NOT LIKE '%.csv' THEN 'refused'
                WHEN bool_or(len(fields) <> len(header)) THEN 'failed'
                ELSE 'converted' END AS status
    FROM {{ csv_lines }}
    WHERE dataset <> 'zones'
    GROUP BY file_path
)
SELECT file_path, status,
       if(status = 'converted', file_path[:-5] || '.parquet', NULL) AS dest_path,
       if(status = 'converted', records, NULL) AS row_count,
       if(status = 'converted', width, NULL) AS column_count
FROM files
