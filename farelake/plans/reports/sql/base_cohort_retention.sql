WITH bases AS (
    SELECT base, date_trunc('month', min(file_month))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM {{ base_trips }}
    GROUP BY base
)
SELECT cohort_month, datediff('month', cohort_month, file_month)::INT AS months_since,
       count(DISTINCT base) AS active_bases, cohort_size, active_bases / cohort_size AS retention
FROM {{ base_trips }} JOIN bases USING (base)
GROUP BY cohort_month, months_since, cohort_size
