SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month) AS share, rank() OVER by_size::INT AS place,
       sum(trips) OVER by_size / sum(trips) OVER (PARTITION BY pickup_month) AS cumulative_share
FROM (
    SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, base, count(*) AS trips
    FROM {{ base_trips }}
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
WINDOW by_size AS (PARTITION BY pickup_month ORDER BY trips DESC)
