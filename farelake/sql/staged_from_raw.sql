-- The staged columns, from a table "raw" of cab trips that the enclosing query defines.
SELECT service,
       md5(concat(vendorid, '-', strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S+00'))) AS tripid,
       vendorid,
       ratecodeid,
       pulocationid AS pickup_locationid,
       dolocationid AS dropoff_locationid,
       pickup_datetime,
       dropoff_datetime,
       store_and_fwd_flag,
       passenger_count,
       trip_distance::TEXT::DECIMAL(38, 9) AS trip_distance,
       if(service = 'yellow', 1, trip_type) AS trip_type,
       fare_amount::TEXT::DECIMAL(38, 9) AS fare_amount,
       extra::TEXT::DECIMAL(38, 9) AS extra,
       mta_tax::TEXT::DECIMAL(38, 9) AS mta_tax,
       tip_amount::TEXT::DECIMAL(38, 9) AS tip_amount,
       tolls_amount::TEXT::DECIMAL(38, 9) AS tolls_amount,
       if(service = 'yellow', 0, ehail_fee)::TEXT::DECIMAL(38, 9) AS ehail_fee,
       improvement_surcharge::TEXT::DECIMAL(38, 9) AS improvement_surcharge,
       total_amount::TEXT::DECIMAL(38, 9) AS total_amount,
       payment_type,
       if(payment_type > 0,
          ['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'][payment_type],
          NULL) AS payment_type_description,
       congestion_surcharge::TEXT::DECIMAL(38, 9) AS congestion_surcharge,
       file_month
FROM raw
