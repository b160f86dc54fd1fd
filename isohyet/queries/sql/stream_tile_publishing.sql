SELECT dataset_id, var_name, obs_date, tile_id, raster_id, if(is_empty, 'empty', 'published') AS tile_state,
       list_count(masked) AS n_valid, list_sum(masked) AS val_sum
FROM raster_tiles SEMI JOIN variables USING (dataset_id, var_name) WHERE sound
QUALIFY row_number() OVER (PARTITION BY dataset_id, var_name, obs_date, tile_id ORDER BY landed_at DESC,
    raster_id DESC) = 1
