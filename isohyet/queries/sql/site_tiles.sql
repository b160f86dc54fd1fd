WITH placed AS (
    SELECT s.*, floor(lat / tile_size)::BIGINT * tile_size AS y, floor(lon / tile_size)::BIGINT * tile_size AS x,
           printf('%s%02d%s%03d', if(y < 0, 's', 'n'), abs(y), if(x < 0, 'w', 'e'), abs(x)) AS tile_id
    FROM sites s JOIN settings USING (dataset_id) WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT site_id, p.tile_id, count(DISTINCT object_key) AS n_published, arg_max(object_key, obs_date) AS latest_key
FROM placed p LEFT JOIN tile_saves t
    ON p.dataset_id = t.dataset_id AND p.var_name = t.var_name AND p.tile_id = t.tile_id
   AND obs_date BETWEEN coalesce(first_day, obs_date) AND coalesce(final_day, obs_date)
GROUP BY ALL
