SELECT dataset_id, (SELECT count(DISTINCT scene) FROM ledgers l WHERE l.dataset_id = d.dataset_id) AS n_discovered,
       count(scene) AS n_series, coalesce(sum(n_written), 0)::BIGINT AS n_slices,
       min(first_written) AS first_written, max(last_written) AS last_written,
       coalesce([s[2] FOR s IN list_sort(list(DISTINCT (scene_num, scene)) FILTER (scene IS NOT NULL))],
           []) AS scene_names
FROM datasets d LEFT JOIN (
    FROM written_spans JOIN scenes USING (scene)
    SEMI JOIN variables USING (dataset_id, var_name) SEMI JOIN cube_stores USING (dataset_id, scene)
) USING (dataset_id)
GROUP BY d.dataset_id
