SELECT service, file_month, vendorid, count(*) AS trips, count(gap) AS checked,
       count(*) FILTER (gap <> 0) AS mismatched,
       coalesce(sum(gap), 0) AS net_gap, coalesce(sum(abs(gap)), 0) AS absolute_gap
FROM (
    SELECT *, rounded_total - list_sum([coalesce(charge, 0)::TEXT::DECIMAL(38, 2) FOR charge IN [
               fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
               congestion_surcharge, ehail_fee
           ]]) AS gap
    FROM {{ cab_trips }}
)
GROUP BY ALL
