SELECT pulocationid, row_number() OVER (PARTITION BY pulocationid ORDER BY trips DESC, dolocationid)::INT AS place,
       dolocationid, route, trips, trips / sum(trips) OVER (PARTITION BY pulocationid) AS share
FROM (SELECT pulocationid, dolocationid, route, count(*) AS trips FROM {{ zoned_yellow_trips }} GROUP BY ALL)
QUALIFY place <= 3
