-- The headers and records of all downloaded files, split into fields. A trip file has a dataset and a period.
WITH named AS (
    SELECT file_path, line_no, line_text,
           unnest(regexp_extract(file_path, '(?:^|/)(yellow|green|fhv)_tripdata_(\d{4}-(?:0[1-9]|1[0-2]))\.csv$',
                                 ['dataset', 'period']))
    FROM trip_file_lines
    UNION ALL
    SELECT 'zones', line_no, line_text, 'zones', 'latest' FROM zone_file_lines
), fielded AS (
    SELECT *,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS written
    FROM named
)
SELECT *,
       string_split(file_path, '/')[-1] AS file_name,
       line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
       [lower(f) FOR f IN arg_min(written, line_no) OVER (PARTITION BY file_path)] AS header,
       [if(f IN ('', 'NA', 'N/A'), NULL, f) FOR f IN written] AS fields
FROM fielded
QUALIFY is_header OR trim(line_text, ' ') <> ''
