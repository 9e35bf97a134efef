WITH raw AS (
    SELECT *, dataset AS service, period AS file_month
    FROM {{ csv_records }}
    WHERE dataset IN ('yellow', 'green') AND period >= '2019-01' AND reason IS NULL
)
SELECT * EXCLUDE (file_month) FROM {{ staged_from_raw }}
