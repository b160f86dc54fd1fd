WITH earlier AS (
    SELECT dataset_id, scene, var_name, obs_date, count(*) AS n_cells, count(val) AS n_valid, sum(val) AS val_sum
    FROM stored GROUP BY ALL
),
reloaded AS (
    SELECT w.* FROM newest_windows w JOIN published_days USING (dataset_id, var_name, obs_date)
    WHERE source_kind = 'daily_files' AND fits
)
SELECT dataset_id, scene, var_name, obs_date,
       CASE WHEN fits IS NULL THEN 'kept' WHEN e.n_cells IS NULL THEN 'added' ELSE 'replaced' END AS outcome,
       if(fits, len(lats) * len(lons), e.n_cells) AS n_cells, if(fits, len(valid), e.n_valid) AS n_valid,
       if(fits, list_sum(valid), e.val_sum) AS val_sum
FROM earlier e FULL JOIN reloaded USING (dataset_id, scene, var_name, obs_date)
