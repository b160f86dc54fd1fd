WITH days AS (
    SELECT site_id, obs_date, val, val::DOUBLE - threshold AS excess
    FROM site_cells JOIN stored USING (dataset_id, scene, var_name, lat, lon)
    WHERE val IS NOT NULL AND obs_date BETWEEN coalesce(first_day, obs_date) AND coalesce(final_day, obs_date)
)
SELECT site_id, count(val) AS n_days, count(*) FILTER (excess > 0) AS n_triggers,
       min(obs_date) FILTER (excess > 0) AS first_trigger,
       coalesce(sum(excess) FILTER (excess > 0), 0) AS excess_sum, max(val) AS peak_val,
       first(obs_date ORDER BY val DESC, obs_date) AS peak_date
FROM site_cells LEFT JOIN days USING (site_id) WHERE threshold IS NOT NULL GROUP BY ALL
