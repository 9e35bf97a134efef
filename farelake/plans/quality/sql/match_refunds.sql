SELECT service, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, abs(rounded_total) AS amount,
       count(*) FILTER (rounded_total > 0) AS charges, count(*) FILTER (rounded_total < 0) AS refunds,
       greatest(refunds - charges, 0) AS unmatched_refunds
FROM {{ cab_trips }}
GROUP BY service, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, amount
HAVING refunds > 0
