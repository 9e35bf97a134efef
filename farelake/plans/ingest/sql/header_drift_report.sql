WITH feeds AS (
    SELECT dataset, list(column_name ORDER BY ordinal_position) AS known FROM {{ known_columns }} GROUP BY ALL
)
SELECT file_path, dataset AS service,
       coalesce(array_to_string([c FOR c IN known IF NOT list_contains(header, c)], ','), '') AS missing_columns,
       coalesce(array_to_string([c FOR c IN header IF NOT list_contains(known, c)], ','), '') AS extra_columns,
       [list_position(header, c) FOR c IN known IF list_contains(header, c)]
           <> list_sort([list_position(header, c) FOR c IN known IF list_contains(header, c)]) AS reordered
FROM {{ csv_lines }} JOIN feeds USING (dataset)
WHERE is_header AND dataset <> 'zones'
