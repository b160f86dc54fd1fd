SELECT dataset_id, var_name, lat, lon, val, scene, count(*) OVER cell AS n_scenes
FROM stored JOIN scenes USING (scene) WHERE obs_date = DATE '2024-12-20'
WINDOW cell AS (PARTITION BY dataset_id, var_name, lat, lon)
QUALIFY row_number() OVER (cell ORDER BY val IS NULL, scene_num, scene) = 1
