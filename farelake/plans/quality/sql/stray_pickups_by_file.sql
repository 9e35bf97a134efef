SELECT service, file_month, count(*) AS trips,
       count(*) FILTER (datediff('month', file_month, pickup_datetime) < 0) AS before_month,
       count(*) FILTER (datediff('month', file_month, pickup_datetime) = 0) AS in_month,
       count(*) FILTER (datediff('month', file_month, pickup_datetime) > 0) AS after_month,
       count(*) - count(pickup_datetime) AS undated,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM {{ all_trips }}
GROUP BY ALL
