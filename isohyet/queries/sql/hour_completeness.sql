SELECT dataset_id, field_name, shift_hours, obs_date, len(times)::INT AS n_hours, len(times) = 24 AS is_complete,
       [obs_date + to_hours(h) FOR h IN range(shift_hours, shift_hours + 24)
           IF NOT list_contains(times, obs_date + to_hours(h))] AS absent_times
FROM (SELECT dataset_id, field_name, shift_hours, obs_date,
    list(DISTINCT valid_time) AS times FROM mirror_hours GROUP BY ALL)
