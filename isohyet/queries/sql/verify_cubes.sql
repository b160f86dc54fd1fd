WITH gaps AS (
    SELECT dataset_id, scene, var_name,
           list(if(n_days = 1, run_start::VARCHAR, run_start || ' → ' || run_end) ORDER BY run_start) AS runs
    FROM span_runs WHERE status = 'gap' GROUP BY ALL
)
SELECT dataset_id, scene, var_name,
       CASE WHEN lateness IS NULL THEN 'no_data' WHEN lateness > 90 THEN 'incomplete' WHEN lateness > 3 THEN 'late'
           ELSE 'current' END AS status,
       first_written, last_written, coalesce(n_written, 0) AS n_written, coalesce(len(missing_days), 0) AS n_missing,
       coalesce(n_gaps, 0) AS n_gaps, lateness,
       array_to_string(runs[1:3], ', ') || if(len(runs) > 3, '…', '') AS gap_text
FROM audited_series LEFT JOIN ledgers USING (dataset_id, scene, var_name) LEFT JOIN gaps
    USING (dataset_id, scene, var_name)
