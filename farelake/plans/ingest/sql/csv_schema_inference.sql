WITH lines AS (
    SELECT * FROM {{ csv_lines }} WHERE file_path LIKE '%.csv' AND len(fields) = len(header)
), cells AS (
    SELECT file_path, is_header, unnest(range(len(header)))::INT AS column_position, unnest(written) AS as_written,
           unnest(if(is_header, [], fields)) AS field
    FROM lines
)
SELECT file_path, column_position, max(as_written) FILTER (is_header) AS column_name,
       CASE count(field)
           WHEN 0 THEN 'empty'
           WHEN count(try_cast(field AS BIGINT)) FILTER (regexp_full_match(field, '-?\d+')) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(field, '-?(\d+\.?\d*|\.\d+)')) THEN 'double'
           WHEN count(*) FILTER (field = strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'))
               THEN 'timestamp'
           ELSE 'string' END AS inferred_type,
       count(*) - 1 - count(field) AS null_count,
       count(field) AS value_count
FROM cells
GROUP BY file_path, column_position
