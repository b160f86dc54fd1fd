SELECT dataset_id, field_name, obs_date, count(*) AS n_pairs, avg(abs(day_mean - val)) AS mean_abs_diff,
       max(abs(day_mean - val)) AS max_abs_diff, count(*) FILTER (abs(day_mean - val) > 0.01) AS n_off
FROM mirror_days JOIN (SELECT *, valid_time::DATE AS obs_date FROM mirror WHERE cadence = 'daily')
    USING (dataset_id, field_name, obs_date, lat, lon)
WHERE shift_hours = 0 AND day_mean - val IS NOT NULL GROUP BY ALL
