SELECT dataset_id, scene, var_name,
       concat_ws('/', product, edition, '_ledger', scene, var_name || '.json') AS object_key,
       l.written_days IS NOT NULL AS has_document,
       coalesce(l.written_days, []) AS written_days, coalesce(l.missing_days, []) AS missing_days
FROM ledgers l
FULL JOIN (SELECT dataset_id, scene, var_name FROM cube_stores JOIN variables USING (dataset_id))
    USING (dataset_id, scene, var_name)
JOIN datasets USING (dataset_id)
