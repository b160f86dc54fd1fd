WITH days AS (
    SELECT *, n < max(n) OVER (PARTITION BY dataset_id, var_name) AS is_short
    FROM (SELECT dataset_id, var_name, obs_date, count(DISTINCT object_key) AS n FROM tile_saves GROUP BY ALL)
)
SELECT dataset_id, var_name, coalesce(sum(n), 0)::BIGINT AS n_tiles, count(obs_date) AS n_dates,
       min(obs_date) AS first_date, max(obs_date) AS last_date, min(n) AS min_tiles, max(n) AS max_tiles,
       count(*) FILTER (is_short) AS n_short,
       coalesce((list(obs_date ORDER BY obs_date) FILTER (is_short))[1:10], []) AS short_dates
FROM variables LEFT JOIN days USING (dataset_id, var_name) GROUP BY dataset_id, var_name
