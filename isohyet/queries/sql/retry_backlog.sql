SELECT dataset_id, scene, var_name, obs_date, count(*) AS n_attempts, min(finished_at) AS first_failed_at,
       last(http_status ORDER BY finished_at, fetch_id) AS last_status,
       last(error_text ORDER BY finished_at, fetch_id) AS last_error
FROM (SELECT *, unnest(asked_days) AS obs_date FROM fetches) ANTI JOIN ledger_days
    USING (dataset_id, scene, var_name, obs_date)
GROUP BY ALL HAVING bool_and(failed)
