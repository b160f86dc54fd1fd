WITH days AS (FROM stored WHERE dataset_id = 'embra' AND var_name = 'temp_high' AND val IS NOT NULL),
limits AS (
    SELECT scene, lat, lon, list(val ORDER BY val)[(9 * count(*) + 9) // 10] AS hot_limit
    FROM days GROUP BY scene, lat, lon HAVING count(*) >= 365
)
SELECT scene, lat, lon, min(obs_date) AS wave_start, count(*)::INT AS n_days, hot_limit, max(val) AS peak_val,
       sum(val::DOUBLE - hot_limit::DOUBLE) AS degree_days
FROM (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY scene, lat, lon ORDER BY obs_date))::INT AS run
    FROM days JOIN limits USING (scene, lat, lon) WHERE val > hot_limit
)
GROUP BY scene, lat, lon, hot_limit, run HAVING n_days >= 3
