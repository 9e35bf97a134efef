WITH fares AS (
    SELECT vendorid, tpep_pickup_datetime AS pickup_datetime, pulocationid, dolocationid,
           fare_amount::TEXT::DECIMAL(38, 2) AS fare_amount
    FROM yellow_trips
    WHERE yellow_trips.fare_amount > 0
), routes AS (
    SELECT pulocationid, dolocationid, count(*) AS n, list(fare_amount ORDER BY fare_amount) AS sorted,
           sorted[ceil(n / 4)::INT] AS q1, sorted[ceil(3 * n / 4)::INT] AS q3
    FROM fares
    GROUP BY pulocationid, dolocationid
)
SELECT fares.*, n AS route_trips, q3 + 3 * (q3 - q1) AS upper_fence
FROM fares JOIN routes USING (pulocationid, dolocationid)
WHERE n >= 5 AND fare_amount > upper_fence
