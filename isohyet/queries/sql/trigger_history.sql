WITH days AS (
    SELECT site_id, obs_date, val::DOUBLE > threshold AS hit
    FROM site_cells JOIN stored USING (dataset_id, scene, var_name, lat, lon) WHERE hit IS NOT NULL
)
SELECT *, (row_number() OVER (PARTITION BY site_id ORDER BY n_triggers DESC, obs_year))::INT AS year_rank
FROM (
    SELECT d.site_id, year(d.obs_date)::INT AS obs_year, count(*) AS n_days, count(*) FILTER (d.hit) AS n_triggers,
           count(*) FILTER (d.hit AND p.hit IS NOT TRUE) AS n_events
    FROM days d LEFT JOIN days p ON p.site_id = d.site_id AND p.obs_date = d.obs_date - 1 GROUP BY ALL
)
