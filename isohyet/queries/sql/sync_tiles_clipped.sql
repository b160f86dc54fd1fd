WITH tiles AS (
    SELECT dataset_id, var_name, obs_date, tile_id, count(val) AS n_valid, sum(val) AS val_sum,
           min(lon) - 0.125 AS west, min(lat) - 0.125 AS south, max(lon) + 0.125 AS east, max(lat) + 0.125 AS north
    FROM ready_values JOIN tile_grid USING (tile_size)
    WHERE obs_date BETWEEN start_date AND last_day
      AND lon + 0.125 > tile_west AND lon - 0.125 < tile_west + tile_size
      AND lat + 0.125 > tile_south AND lat - 0.125 < tile_south + tile_size
    GROUP BY ALL
),
outcomes AS (
    SELECT dataset_id, var_name, obs_date, tile_id,
           CASE WHEN state IS NOT NULL THEN 'existing' WHEN n_valid = 0 THEN 'empty' ELSE 'uploaded' END AS outcome
    FROM tiles LEFT JOIN tile_states USING (dataset_id, var_name, obs_date, tile_id)
)
SELECT * FROM outcomes
LEFT JOIN (SELECT *, 'uploaded' AS outcome FROM tiles) USING (dataset_id, var_name, obs_date, tile_id, outcome)
