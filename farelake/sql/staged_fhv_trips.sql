SELECT nullif(regexp_extract(upper(dispatching_base_num), '^ *(B[0-9]{5}) *$', 1), '') AS dispatching_base_num,
       nullif(regexp_extract(upper(affiliated_base_number), '^ *(B[0-9]{5}) *$', 1), '') AS affiliated_base_number,
       pulocationid AS pickup_locationid,
       dolocationid AS dropoff_locationid,
       pickup_datetime,
       dropoff_datetime,
       coalesce(sr_flag = 1, false) AS is_shared
FROM fhv_trips
