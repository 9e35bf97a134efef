WITH trips AS (
    SELECT * FROM {{ all_trips }} WHERE datediff('second', pickup_datetime, dropoff_datetime) BETWEEN 1 AND 86400
), steps AS (
    SELECT service, unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([1, -1]) AS step FROM trips
), levels AS (
    SELECT service, moment::DATE AS pickup_date,
           sum(step) OVER (PARTITION BY service ORDER BY moment)::BIGINT AS peak_trips, moment AS peak_at
    FROM steps
    QUALIFY step = 1
)
SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY service, pickup_date ORDER BY peak_trips DESC, peak_at) = 1
