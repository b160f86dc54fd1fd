SELECT dataset_id, var_name, obs_date,
       coalesce(list_sort(list(DISTINCT tile_id) FILTER (tile_id IS NOT NULL)), []) AS tile_ids,
       coalesce(list_sort(list(DISTINCT tile_id) FILTER (state = 'published')), []) AS stale_ids,
       bool_or(bad) AS had_bad_save
FROM (SELECT dataset_id, var_name, obs_date, tile_ids IS NULL AS bad,
    unnest(list_append(tile_ids, NULL)) AS tile_id FROM marker_saves)
LEFT JOIN tile_states USING (dataset_id, var_name, obs_date, tile_id)
GROUP BY dataset_id, var_name, obs_date
