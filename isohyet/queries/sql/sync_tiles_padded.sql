SELECT dataset_id, var_name, obs_date, tile_id,
       CASE WHEN state IS NOT NULL THEN 'existing' WHEN NOT sound THEN 'error' WHEN is_empty THEN 'empty'
           ELSE 'uploaded' END AS outcome,
       if(outcome = 'uploaded', t.west + col_0 * px_deg, NULL) AS west,
       if(outcome = 'uploaded', t.north - row_0 * px_deg, NULL) AS north,
       if(outcome = 'uploaded', side, NULL) AS n_cols, if(outcome = 'uploaded', masked, NULL) AS pixels
FROM raster_tiles t SEMI JOIN published_days USING (dataset_id, var_name, obs_date)
LEFT JOIN tile_states USING (dataset_id, var_name, obs_date, tile_id)
QUALIFY row_number() OVER (PARTITION BY dataset_id, var_name, obs_date, tile_id ORDER BY landed_at DESC,
    raster_id DESC) = 1
