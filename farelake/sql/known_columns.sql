SELECT replace(replace(table_name, '_trips', ''), 'taxi_', '') AS dataset, column_name, data_type, ordinal_position
FROM information_schema.columns
WHERE table_name IN ('yellow_trips', 'green_trips', 'fhv_trips', 'taxi_zones') AND column_name <> 'file_month'
