WITH routed AS (
    SELECT *, CASE WHEN var_no IS NULL THEN 'unknown' WHEN daily_field IS NOT NULL THEN 'daily'
                   WHEN hourly_field IS NOT NULL AND hourly_statistic IN ('max', 'mean', 'sum') THEN 'hourly'
                   WHEN hourly_field IS NOT NULL THEN 'error' ELSE 'skipped' END AS route,
           if(route IN ('daily', 'hourly'), coalesce(daily_field, hourly_field), NULL) AS field_name
    FROM (
        SELECT request_id, dataset_id, unnest(list_distinct(asked)) AS var_name
        FROM requests WHERE source_override = 'mirror' AND verdict != 'unknown_dataset'
    ) LEFT JOIN variables USING (dataset_id, var_name)
),
held AS (SELECT dataset_id, cadence AS route, field_name, max(valid_time) AS held_until FROM mirror_fields GROUP BY ALL)
SELECT request_id, var_name, route, field_name, if(route = 'hourly', hourly_statistic, NULL) AS daily_rule, held_until
FROM routed LEFT JOIN held USING (dataset_id, route, field_name)
