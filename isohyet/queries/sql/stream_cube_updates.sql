SELECT dataset_id, scene, var_name, obs_date, raster_id, len(lats) * len(lons) AS n_cells, len(valid) AS n_valid,
       list_sum(valid) AS val_sum
FROM cube_windows SEMI JOIN variables USING (dataset_id, var_name) WHERE fits
QUALIFY row_number() OVER (PARTITION BY dataset_id, scene, var_name, obs_date ORDER BY landed_at DESC,
    raster_id DESC) = 1
