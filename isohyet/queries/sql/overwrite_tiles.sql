WITH newest AS (
    SELECT * FROM raster_tiles SEMI JOIN published_days USING (dataset_id, var_name, obs_date)
    QUALIFY row_number() OVER (PARTITION BY dataset_id, var_name, obs_date, tile_id ORDER BY landed_at DESC,
        raster_id DESC) = 1
)
SELECT dataset_id, var_name, obs_date, tile_id, state AS state_before,
       CASE WHEN raster_id IS NULL THEN state WHEN is_empty THEN 'empty' ELSE 'published' END AS state_after, raster_id
FROM (FROM tile_states SEMI JOIN variables USING (dataset_id, var_name))
FULL JOIN (FROM newest WHERE sound) USING (dataset_id, var_name, obs_date, tile_id)
