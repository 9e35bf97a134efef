SELECT service, strftime(file_month, '%Y') AS year, strftime(file_month, '%Y-%m') AS period,
       strftime(file_month, '%Y_%m') AS table_suffix, count(*) AS trips
FROM {{ all_trips }}
GROUP BY ALL
