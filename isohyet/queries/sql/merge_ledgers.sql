SELECT m.*, l.status AS status_before FROM merged_days m LEFT JOIN ledger_days l
           USING (dataset_id, scene, var_name, obs_date)
