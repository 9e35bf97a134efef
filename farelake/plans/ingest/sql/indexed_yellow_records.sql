-- The valid yellow records, with their times taken by position, numbered month by month.
WITH lines AS (
    SELECT * REPLACE (
        [header[1], 'tpep_pickup_datetime', 'tpep_dropoff_datetime'] || [if(c LIKE 'tpep%', '', c) FOR c IN header[4:]]
        AS header
    )
    FROM {{ csv_lines }}
    WHERE dataset = 'yellow' AND len(header) >= 3
), records AS {{ typed_from_lines }}
SELECT row_number() OVER (PARTITION BY period ORDER BY file_path, line_no) - 1 AS index,
       * EXCLUDE (file_path, line_no, source_year, source_month)
FROM {{ yellow_from_records }}
