WITH calendar AS (
    SELECT snapshot_date, lag(snapshot_date) OVER in_order AS previous_date,
           lead(snapshot_date) OVER in_order AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM zone_snapshots)
    WINDOW in_order AS (ORDER BY snapshot_date)
), marked AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY locationid, borough, zone, service_zone ORDER BY snapshot_date)
                  IS DISTINCT FROM previous_date AS opens
    FROM zone_snapshots JOIN calendar USING (snapshot_date)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY locationid ORDER BY snapshot_date) AS run FROM marked
)
SELECT locationid, borough, zone, service_zone, min(snapshot_date) AS valid_from,
       last(next_date ORDER BY snapshot_date) AS valid_to, bool_or(next_date IS NULL) AS is_current
FROM numbered
GROUP BY locationid, borough, zone, service_zone, run
