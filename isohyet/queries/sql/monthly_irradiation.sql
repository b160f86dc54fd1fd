SELECT scene, lat, lon, date_trunc('month', obs_date)::DATE AS month_start, count(val)::INT AS n_days,
       sum(if(val > 0, val, 0)) / 3600000 AS kwh_m2, count(val) = day(last_day(min(obs_date))) AS is_complete
FROM stored WHERE dataset_id = 'aerum' AND var_name = 'solar_sum' GROUP BY ALL
