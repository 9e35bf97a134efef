WITH quarters AS (
    SELECT service, year(pickup_datetime)::INT AS pickup_year, quarter(pickup_datetime)::INT AS pickup_quarter,
           sum(rounded_total) AS revenue
    FROM {{ cab_trips }}
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT q.*, b.revenue AS revenue_year_before, (q.revenue - b.revenue)::DOUBLE / nullif(b.revenue, 0) AS growth
FROM quarters q
LEFT JOIN quarters b ON (b.service, b.pickup_year + 1, b.pickup_quarter) = (q.service, q.pickup_year, q.pickup_quarter)
