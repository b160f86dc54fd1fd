WITH tried AS (
    SELECT o.* FROM raster_outcomes o JOIN written_spans USING (dataset_id, scene, var_name)
    WHERE outcome != 'skipped' AND obs_date > first_written AND (obs_date < last_written OR lateness > 3)
),
listed AS (FROM ledger_days UNION ALL FROM tried WHERE outcome != 'failed'),
afterwards AS (
    SELECT dataset_id, scene, var_name, newest,
           newest - oldest + 1 - count(*) FILTER (obs_date BETWEEN oldest AND newest) AS gaps_after
    FROM (
        SELECT *, min(if(status = 'written', obs_date, NULL)) OVER w AS oldest,
               max(if(status = 'written', obs_date, NULL)) OVER w AS newest
        FROM listed WINDOW w AS (PARTITION BY dataset_id, scene, var_name)
    )
    GROUP BY dataset_id, scene, var_name, oldest, newest
)
SELECT dataset_id, scene, var_name, n_gaps AS gaps_before, lateness AS lateness_before,
       count(*) FILTER (outcome = 'written') AS n_written, count(*) FILTER (outcome = 'missing') AS n_missing,
       count(*) FILTER (outcome = 'failed') AS n_failed, gaps_after,
       (lateness - (newest - last_written))::INT AS lateness_after
FROM written_spans JOIN afterwards USING (dataset_id, scene, var_name)
JOIN variables USING (dataset_id, var_name) JOIN cube_stores USING (dataset_id, scene) JOIN scenes USING (scene)
LEFT JOIN tried USING (dataset_id, scene, var_name)
WHERE source_kind = 'daily_files'
GROUP BY ALL
