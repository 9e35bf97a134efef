SELECT locationid, borough, zone, service_zone FROM {{ csv_records }} WHERE dataset = 'zones' AND reason IS NULL
