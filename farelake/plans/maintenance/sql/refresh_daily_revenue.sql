SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips,
       sum(total_amount::TEXT::DECIMAL(38, 2)) AS total_amount, max(tip_amount) AS largest_tip
FROM {{ replace_reissued_months }}
GROUP BY ALL
