SELECT dataset_id, scene, var_name, edition, nullif(units, '') AS units,
       concat_ws(',', west, south, east, north) AS bbox,
       round_even(step, 3) AS resolution_deg, first_written, last_written, n_written AS n_days, n_gaps,
       if(n_gaps = 0 AND lateness <= 90, 'complete', 'partial') AS status,
       concat_ws('/', product, edition, scene) AS location
FROM written_spans JOIN variables USING (dataset_id, var_name) JOIN scenes USING (scene)
JOIN cube_stores USING (dataset_id, scene) LEFT JOIN grid_steps USING (dataset_id)
