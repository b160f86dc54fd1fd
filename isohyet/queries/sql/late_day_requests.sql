SELECT dataset_id, scene, var_name, obs_date, status IS NOT NULL AS was_missing, sound IS NOT NULL AS has_landed
FROM published_days JOIN cube_stores USING (dataset_id) JOIN scenes USING (scene)
LEFT JOIN ledger_days USING (dataset_id, scene, var_name, obs_date)
LEFT JOIN (SELECT DISTINCT dataset_id, scene, var_name, obs_date, sound FROM raster_windows WHERE sound)
    USING (dataset_id, scene, var_name, obs_date)
WHERE obs_date >= DATE '2025-01-15' - if(source_kind = 'daily_files', 70, 16) AND status IS DISTINCT FROM 'written'
