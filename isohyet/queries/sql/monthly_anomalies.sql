SELECT *, (count(*) OVER w)::INT AS n_years, avg(month_mean) OVER w AS month_normal,
       if(n_years > 1, month_mean - month_normal, NULL) AS anomaly
FROM (
    SELECT dataset_id, scene, var_name, lat, lon, date_trunc('month', obs_date)::DATE AS month_start,
           count(val)::INT AS n_days, avg(val) AS month_mean
    FROM stored GROUP BY ALL HAVING n_days >= 20
)
WINDOW w AS (PARTITION BY dataset_id, scene, var_name, lat, lon, month(month_start))
