SELECT service, file_month, count(DISTINCT pulocationid) AS zones FROM {{ all_trips }} GROUP BY ALL
