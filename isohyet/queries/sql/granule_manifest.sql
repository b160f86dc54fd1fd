SELECT dataset_id, scene, var_name,
       concat_ws(':', product, var_name,
                 left(obs_date::VARCHAR, CASE via WHEN 'daily_files' THEN 10 WHEN 'mirror' THEN 4
                     ELSE 7 END)) AS granule_key,
       via, list(obs_date ORDER BY obs_date) AS pending_days
FROM (
    SELECT *, if(mirror_url IS NOT NULL
                 AND (daily_field IS NOT NULL OR (hourly_field IS NOT NULL
                     AND hourly_statistic IN ('max', 'mean', 'sum'))),
                 'mirror', source_kind) AS via
    FROM pending_slices
)
GROUP BY ALL
