WITH wanted AS (
    SELECT DISTINCT tile_size, tile_id
    FROM tile_grid JOIN scenes
        ON tile_west < east AND tile_west + tile_size > west AND tile_south < north AND tile_south + tile_size > south
    WHERE scene_kind != 'index'
)
SELECT dataset_id, var_name, obs_date, tile_id,
       printf('%s/%s/%s/%s/%s_%s_%s_%s.tif', product, edition, var_name, tile_id,
              product, var_name, strftime(obs_date, '%Y%m%d'), tile_id) AS object_key,
       count(state) OVER (PARTITION BY dataset_id, var_name, obs_date) = 0 AS whole_day
FROM published_days JOIN wanted USING (tile_size) LEFT JOIN tile_states USING (dataset_id, var_name, obs_date, tile_id)
WHERE source_kind = 'daily_files'
QUALIFY state IS NULL
