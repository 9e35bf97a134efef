WITH counts AS (
    SELECT service, date_trunc('month', file_month)::DATE AS file_month, count(*) AS trips
    FROM {{ all_trips }}
    GROUP BY ALL
), calendar AS (
    SELECT service, unnest(generate_series(min(file_month), max(file_month), INTERVAL 1 MONTH))::DATE AS file_month
    FROM counts
    GROUP BY service
), compared AS (
    SELECT service, file_month, coalesce(trips, 0) AS trips,
           (SELECT median(n.trips) FROM counts n
            WHERE n.service = c.service AND abs(datediff('month', n.file_month, c.file_month)) IN (1, 2)) AS usual_trips
    FROM calendar c LEFT JOIN counts USING (service, file_month)
)
SELECT *, CASE WHEN trips = 0 THEN 'missing'
               WHEN trips < usual_trips / 2 THEN 'low'
               WHEN trips > usual_trips * 2 THEN 'high' END AS alert
FROM compared
