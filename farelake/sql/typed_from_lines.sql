-- Typed records and the reason why a bad one is bad, from a table "lines" that the enclosing query defines.
WITH cells AS (
    SELECT file_path, line_no, dataset, unnest(header) AS column_name, unnest(fields) AS field
    FROM lines
    WHERE len(header) = len(fields)
), checked AS (
    SELECT file_path, line_no,
           bool_or(data_type = 'TIMESTAMP' AND field IS NOT NULL
                   AND field IS DISTINCT FROM strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'))
               AS bad_timestamp,
           bool_or(data_type IN ('BIGINT', 'DOUBLE') AND NOT regexp_full_match(field, '-?(\d+\.?\d*|\.\d+)')
                   OR data_type = 'BIGINT' AND field IS NOT NULL AND try_cast(field AS BIGINT) IS NULL) AS bad_number,
           map_from_entries(list((column_name, field))) AS texts,
           map_from_entries(list((column_name, try_cast(field AS BIGINT)))) AS integers,
           map_from_entries(list((column_name, try_cast(field AS DOUBLE)))) AS doubles,
           max(try_cast(field AS TIMESTAMP)) FILTER (column_name LIKE '%pickup_datetime') AS pickup_datetime,
           max(try_cast(field AS TIMESTAMP)) FILTER (column_name LIKE '%dropoff_datetime') AS dropoff_datetime
    FROM cells JOIN {{ known_columns }} USING (dataset, column_name)
    GROUP BY ALL
)
SELECT file_path, file_name, line_no, line_text, dataset, period,
       try_cast(period[:4] AS INT) AS source_year,
       try_cast(period[6:] AS INT) AS source_month,
       CASE WHEN NOT list_contains(header, CASE dataset WHEN 'yellow' THEN 'tpep_pickup_datetime'
                                                        WHEN 'green' THEN 'lpep_pickup_datetime'
                                                        WHEN 'fhv' THEN 'pickup_datetime'
                                                        ELSE 'locationid' END) THEN 'bad_header'
            WHEN len(header) <> len(fields) THEN 'field_count'
            WHEN bad_timestamp THEN 'bad_timestamp'
            WHEN bad_number THEN 'bad_number' END AS reason,
       pickup_datetime,
       dropoff_datetime,
       integers['vendorid'] AS vendorid,
       integers['passenger_count'] AS passenger_count,
       integers['ratecodeid'] AS ratecodeid,
       integers['pulocationid'] AS pulocationid,
       integers['dolocationid'] AS dolocationid,
       integers['payment_type'] AS payment_type,
       integers['trip_type'] AS trip_type,
       integers['sr_flag'] AS sr_flag,
       integers['locationid'] AS locationid,
       doubles['trip_distance'] AS trip_distance,
       doubles['fare_amount'] AS fare_amount,
       doubles['extra'] AS extra,
       doubles['mta_tax'] AS mta_tax,
       doubles['tip_amount'] AS tip_amount,
       doubles['tolls_amount'] AS tolls_amount,
       doubles['ehail_fee'] AS ehail_fee,
       doubles['improvement_surcharge'] AS improvement_surcharge,
       doubles['total_amount'] AS total_amount,
       doubles['congestion_surcharge'] AS congestion_surcharge,
       texts['store_and_fwd_flag'] AS store_and_fwd_flag,
       texts['dispatching_base_num'] AS dispatching_base_num,
       texts['affiliated_base_number'] AS affiliated_base_number,
       texts['borough'] AS borough,
       texts['zone'] AS zone,
       texts['service_zone'] AS service_zone
FROM lines LEFT JOIN checked USING (file_path, line_no)
WHERE NOT is_header
