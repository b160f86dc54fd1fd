SELECT dataset_id, scene, var_name, reason, first_day, final_day,
       if(mirror_url IS NOT NULL AND reason != 'late', 'mirror', NULL) AS source_override
FROM (
    SELECT *, 'gaps' AS reason, first_gap AS first_day, last_gap AS final_day FROM audited_series WHERE n_gaps > 0
    UNION ALL
    SELECT *, 'no_data', start_date, NULL FROM audited_series WHERE lateness IS NULL
    UNION ALL
    SELECT *, if(lateness > 90, 'incomplete', 'late'), last_written + 1, NULL FROM audited_series WHERE lateness > 3
)
