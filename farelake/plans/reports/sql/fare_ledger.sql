SELECT service, pickup_datetime, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, congestion_surcharge, total_amount
FROM {{ staged_trips }}
