WITH versions AS (
    SELECT *, tpep_pickup_datetime::DATE AS pickup_date FROM {{ all_versions }}
), succeeded AS (
    SELECT *, (SELECT min(later.issued_at) FROM yellow_reissues later
               WHERE later.file_month = versions.file_month
                 AND (versions.issued_at IS NULL OR later.issued_at > versions.issued_at)) AS replaced_at
    FROM versions
), stamped AS (
    SELECT *, max(coalesce(replaced_at, issued_at)) OVER (PARTITION BY pickup_date) AS day_refreshed_at FROM succeeded
)
SELECT * EXCLUDE (issued_at, replaced_at) FROM stamped WHERE replaced_at IS NULL
