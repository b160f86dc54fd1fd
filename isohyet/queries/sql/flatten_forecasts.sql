SELECT dataset_id, source_file, file_field, valid_time, lat, lon, step_hours, val FROM forecasts
QUALIFY step_hours = min(step_hours) OVER (PARTITION BY dataset_id, source_file, file_field, valid_time, lat, lon)
