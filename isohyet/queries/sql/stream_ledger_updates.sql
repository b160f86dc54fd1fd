SELECT dataset_id, scene, var_name, count(*) FILTER (status = 'written') AS n_written,
       count(*) FILTER (status = 'missing') AS n_missing,
       first_written, last_written,
       coalesce(last_written - first_written + 1 - count(*) FILTER (obs_date BETWEEN first_written AND last_written),
           0) AS n_gaps
FROM (
    SELECT *, min(if(status = 'written', obs_date, NULL)) OVER w AS first_written,
           max(if(status = 'written', obs_date, NULL)) OVER w AS last_written
    FROM merged_days WINDOW w AS (PARTITION BY dataset_id, scene, var_name)
)
GROUP BY dataset_id, scene, var_name, first_written, last_written
