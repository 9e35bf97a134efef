SELECT service, md5(concat(vendorid, '-', strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S+00'))) AS tripid,
       count(*) AS row_count, count(DISTINCT record) AS distinct_rows, count(DISTINCT file_month) AS file_months
FROM (SELECT *, row(*COLUMNS(* EXCLUDE (file_month))) AS record FROM {{ cab_trips }})
GROUP BY ALL
HAVING row_count > 1
