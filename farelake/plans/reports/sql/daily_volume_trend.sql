WITH calendar AS (
    SELECT service, unnest(generate_series(DATE '2019-01-01', DATE '2021-07-31', INTERVAL 1 DAY))::DATE AS pickup_date
    FROM (VALUES ('yellow'), ('green'), ('fhv')) services(service)
), daily AS (
    SELECT c.service, pickup_date, count(pickup_datetime) AS trips
    FROM calendar c LEFT JOIN {{ all_trips }} t ON t.service = c.service AND pickup_datetime::DATE = pickup_date
    GROUP BY ALL
)
SELECT *, avg(trips) OVER (PARTITION BY service ORDER BY pickup_date RANGE INTERVAL 6 DAYS PRECEDING) AS avg_7_days,
       trips - lag(trips, 7) OVER (PARTITION BY service ORDER BY pickup_date) AS change_vs_last_week
FROM daily
