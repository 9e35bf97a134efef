WITH calendar AS (
    SELECT dataset,
           strftime(unnest(generate_series(DATE '2019-01-01', last_month, INTERVAL 1 MONTH)), '%Y-%m') AS period
    FROM (VALUES ('yellow', DATE '2021-08-01'), ('green', DATE '2021-08-01'), ('fhv', DATE '2019-12-01'))
        feeds(dataset, last_month)
    UNION ALL
    SELECT 'zones', 'latest'
), files AS (
    SELECT dataset, period, count(*) AS found, count(*) FILTER (NOT list_contains(header, required)) AS refused
    FROM {{ csv_lines }}
    JOIN (VALUES ('yellow', 'tpep_pickup_datetime'), ('green', 'lpep_pickup_datetime'), ('fhv', 'pickup_datetime'),
                 ('zones', 'locationid')) feeds(dataset, required) USING (dataset)
    WHERE is_header
    GROUP BY ALL
), counts AS (
    SELECT dataset, period, count(*) FILTER (reason IS NULL) AS landed,
           count(*) FILTER (reason <> 'bad_header') AS rejected
    FROM {{ csv_records }}
    GROUP BY ALL
)
SELECT dataset, period,
       CASE WHEN found IS NULL THEN 'missing' WHEN found = refused THEN 'failed' ELSE 'landed' END AS status,
       coalesce(found, 0) AS files_found, coalesce(refused, 0) AS files_refused,
       coalesce(landed, 0) AS rows_landed, coalesce(rejected, 0) AS rows_rejected
FROM calendar LEFT JOIN files USING (dataset, period) LEFT JOIN counts USING (dataset, period)
