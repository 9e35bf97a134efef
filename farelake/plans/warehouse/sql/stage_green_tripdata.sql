SELECT * EXCLUDE (service, file_month) FROM {{ staged_trips }} WHERE service = 'green'
