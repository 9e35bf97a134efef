SELECT file_month, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, min(cell) AS min_value, max(cell) AS max_value
FROM yellow_trips UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (
        COLUMNS(* EXCLUDE (file_month, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag))
    )
)
GROUP BY ALL
