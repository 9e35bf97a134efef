SELECT * EXCLUDE (issued_at), count(*) - count(issued_at) AS copies_before, count(issued_at) AS copies_after
FROM (
    SELECT * FROM yellow_trips WHERE file_month IN (SELECT file_month FROM yellow_reissues)
    UNION ALL BY NAME
    SELECT * FROM {{ replace_reissued_months }} WHERE issued_at IS NOT NULL
)
GROUP BY ALL
HAVING copies_before <> copies_after
