SELECT source_year, source_month, period, dispatching_base_num, pickup_datetime, dropoff_datetime, pulocationid,
       dolocationid, sr_flag, affiliated_base_number
FROM {{ csv_records }}
WHERE dataset = 'fhv' AND reason IS NULL
