SELECT dataset_id, scene, var_name, run_start, run_end, status, n_days::INT AS n_days,
       (row_number() OVER (PARTITION BY dataset_id, scene, var_name, status ORDER BY run_start))::INT AS run_no
FROM span_runs
