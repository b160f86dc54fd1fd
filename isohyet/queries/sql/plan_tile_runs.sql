WITH sizes AS (SELECT request_id, count(*) AS n_tiles FROM request_tiles GROUP BY ALL),
wanted AS (
    SELECT r.*, var_name, product, edition, coalesce(n_tiles, 0) AS n_tiles, range_end - range_start + 1 AS n_days
    FROM requests r JOIN variables USING (dataset_id) LEFT JOIN sizes USING (request_id)
    WHERE out_format = 'tiles' AND verdict = 'ok' AND list_contains(asked, var_name)
),
settled AS (
    SELECT request_id, var_name, obs_date, count(*) AS n_tiles
    FROM request_tiles JOIN tile_states USING (dataset_id, tile_id)
    WHERE NOT is_overwrite AND obs_date BETWEEN range_start AND range_end GROUP BY ALL
),
finished AS (SELECT request_id, var_name, n_tiles, count(*) AS n_finished FROM settled GROUP BY ALL),
objects AS (
    SELECT dataset_id, var_name, count(DISTINCT object_key) AS n_objects
    FROM variables JOIN archive_objects ON starts_with(object_key, concat_ws('/', product, edition, var_name, ''))
        GROUP BY ALL
)
SELECT request_id, n_tiles, sum(n_days * n_tiles)::BIGINT AS n_expected,
       sum(if(is_overwrite, 0, coalesce(n_objects, 0)))::BIGINT AS n_existing,
       sum(if(n_tiles = 0, 0, n_days - coalesce(n_finished, 0)))::BIGINT AS n_pending
FROM wanted LEFT JOIN finished USING (request_id, var_name, n_tiles) LEFT JOIN objects USING (dataset_id, var_name)
GROUP BY ALL
