SELECT object_key, dataset_id, var_name, obs_date, tile_id, x AS west, y AS south, x + tile_size AS east,
       y + tile_size AS north,
       count(DISTINCT t.modified_at) AS n_saves, max(t.modified_at) AS modified_at,
       last(t.size_bytes ORDER BY t.modified_at, t.size_bytes) AS size_bytes
FROM (
    SELECT *, if(tile_id[1] = 's', -1, 1) * tile_id[2:3]::INT AS y,
           if(tile_id[4] = 'w', -1, 1) * tile_id[5:7]::INT AS x FROM tile_saves
) t
GROUP BY ALL
