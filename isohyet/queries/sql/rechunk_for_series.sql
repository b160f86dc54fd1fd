SELECT dataset_id, scene, var_name, ((obs_date - axis_start) // 365)::INT AS time_block,
       (list_position(lats, lat) - 1) // 128 AS lat_block, (list_position(lons, lon) - 1) // 128 AS lon_block,
       count(*) AS n_cells, count(val) AS n_valid, sum(val) AS val_sum, min(obs_date) AS first_date,
       max(obs_date) AS last_date
FROM stored JOIN cube_stores USING (dataset_id, scene) GROUP BY ALL
