WITH moments AS (
    SELECT base, pickup_datetime, count(*) AS trips,
           pickup_datetime - lag(pickup_datetime) OVER (PARTITION BY base ORDER BY pickup_datetime) AS silence
    FROM {{ base_trips }}
    WHERE pickup_datetime IS NOT NULL
    GROUP BY base, pickup_datetime
), numbered AS (
    SELECT *,
           count(*) FILTER (silence > INTERVAL 30 MINUTE) OVER (PARTITION BY base ORDER BY pickup_datetime) AS session
    FROM moments
)
SELECT base, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup, sum(trips)::BIGINT AS trips
FROM numbered
GROUP BY base, session
