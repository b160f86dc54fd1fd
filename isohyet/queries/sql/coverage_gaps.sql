SELECT dataset_id, scene, var_name, obs_date FROM span_days WHERE status = 'gap'
