SELECT payment_type, payment_type_description, count(*) AS trips FROM {{ staged_trips }} GROUP BY ALL
