SELECT dataset_id, source_file, date_trunc('month', obs_date)::DATE AS month_start,
       list_sort(list(DISTINCT var_name)) AS var_names,
       count(DISTINCT scene) AS n_scenes, count(DISTINCT (scene, var_name)) AS n_granules,
       min(west) AS west, min(south) AS south, max(east) AS east, max(north) AS north
FROM pending_slices JOIN scenes USING (scene)
WHERE source_kind IN ('analysis', 'reforecast') AND source_file IS NOT NULL GROUP BY ALL
