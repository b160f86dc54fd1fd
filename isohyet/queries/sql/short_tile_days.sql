SELECT *, max(n_tiles) OVER (PARTITION BY dataset_id, var_name) AS usual_tiles
FROM (SELECT dataset_id, var_name, obs_date, count(DISTINCT object_key) AS n_tiles FROM tile_saves GROUP BY ALL)
QUALIFY n_tiles < usual_tiles
