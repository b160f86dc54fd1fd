SELECT dataset_id, field_name, obs_date, lat, lon, max(day_max) FILTER (shift_hours = 0) AS day_max,
       (max(day_mean) FILTER (shift_hours = 0))::FLOAT AS day_mean,
       (max(day_sum) FILTER (shift_hours = 1))::FLOAT AS day_sum
FROM mirror_days GROUP BY ALL
