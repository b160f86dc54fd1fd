SELECT dataset_id, scene, var_name, obs_date,
       CASE WHEN n IS NULL THEN 'lost_data' WHEN status = 'missing' THEN 'marked_missing'
           WHEN status IS NULL THEN 'unrecorded'
            WHEN n < len(lats) * len(lons) THEN 'short' WHEN valid = 0 THEN 'blank' END AS finding,
       coalesce(n, 0) AS n_cells, coalesce(valid, 0) AS n_valid
FROM (SELECT dataset_id, scene, var_name, obs_date, count(*) AS n, count(val) AS valid FROM stored GROUP BY ALL)
FULL JOIN ledger_days USING (dataset_id, scene, var_name, obs_date) LEFT JOIN cube_stores USING (dataset_id, scene)
WHERE (n IS NOT NULL OR status = 'written') AND finding IS NOT NULL
