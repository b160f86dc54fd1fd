SELECT dataset_id, var_name, obs_date,
       printf('%s%02d%s%03d', if(y < 0, 's', 'n'), abs(y), if(x < 0, 'w', 'e'), abs(x)) AS tile_id,
       count(*) AS n_cells, count(DISTINCT scene) AS n_scenes, min(val) AS val_min, max(val) AS val_max,
       sum(val) AS val_sum
FROM (
    SELECT c.*, floor(lat / tile_size)::BIGINT * tile_size AS y, floor(lon / tile_size)::BIGINT * tile_size AS x
    FROM stored c JOIN settings USING (dataset_id) JOIN scenes USING (scene) WHERE val IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id, var_name, obs_date, lat, lon ORDER BY scene_num, scene) = 1
)
GROUP BY ALL
