SELECT site_id, obs_date, lat AS cell_lat, lon AS cell_lon, val
FROM (
    SELECT *, unnest(generate_series(greatest(first_day, axis_start), least(final_day, axis_end),
               INTERVAL 1 DAY))::DATE AS obs_date
    FROM site_cells WHERE list_contains(var_names, var_name)
) LEFT JOIN stored USING (dataset_id, scene, var_name, obs_date, lat, lon)
