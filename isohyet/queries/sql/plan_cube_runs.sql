WITH days AS (
    SELECT *, list_position(asked, var_name) AS place, coalesce(source_override, source_kind) AS source,
           unnest(generate_series(range_start, range_end, INTERVAL 1 DAY))::DATE AS obs_date
    FROM (SELECT *, unnest(list_distinct(scene_names)) AS scene FROM requests) JOIN variables USING (dataset_id)
    WHERE coalesce(out_format, 'cube') = 'cube' AND verdict = 'ok' AND list_contains(asked, var_name)
),
keyed AS (
    SELECT request_id, scene, place, obs_date, is_overwrite OR status IS NULL AS pending,
           if(pending AND (source != 'mirror' OR daily_field IS NOT NULL
                           OR (hourly_field IS NOT NULL AND hourly_statistic IN ('max', 'mean', 'sum'))),
              concat_ws(':', product, var_name,
                        left(obs_date::VARCHAR, CASE source WHEN 'daily_files' THEN 10 WHEN 'mirror' THEN 4
                            ELSE 7 END)),
              NULL) AS granule
    FROM days LEFT JOIN ledger_days USING (dataset_id, scene, var_name, obs_date)
)
SELECT request_id, scene, count(DISTINCT place)::INT AS n_vars, count(DISTINCT obs_date)::INT AS n_days,
       count(*) FILTER (pending) AS n_pending, count(DISTINCT granule) AS n_granules,
       coalesce([g[2] FOR g IN list_sort(list(DISTINCT (place, granule)) FILTER (granule IS NOT NULL))[1:8]],
           []) AS preview
FROM keyed GROUP BY request_id, scene
