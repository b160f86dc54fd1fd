WITH judged AS (
    SELECT *, CASE WHEN lateness IS NULL THEN 'empty' WHEN n_gaps = 0 AND lateness <= 90 THEN 'ok'
               ELSE 'partial' END AS state
    FROM (SELECT dataset_id, var_name, scene, scene_kind FROM variables, scenes)
    LEFT JOIN written_spans USING (dataset_id, scene, var_name) LEFT JOIN cube_stores USING (dataset_id, scene)
    WHERE NOT (state = 'empty' AND scene_kind = 'index' AND lats IS NULL)
)
SELECT dataset_id, var_name, count(*) FILTER (state = 'ok') AS n_ok, count(*) FILTER (state = 'partial') AS n_partial,
       count(*) FILTER (state = 'empty') AS n_empty,
       CASE WHEN n_partial + n_empty = 0 THEN 'complete' WHEN n_ok + n_partial > 0 THEN 'in_progress'
           ELSE 'pending' END AS status,
       min(first_written) AS first_written, max(last_written) AS last_written,
       round_even(any_value(step), 2) AS resolution_deg
FROM variables LEFT JOIN judged USING (dataset_id, var_name) LEFT JOIN grid_steps USING (dataset_id)
GROUP BY dataset_id, var_name
