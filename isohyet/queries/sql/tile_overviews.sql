WITH RECURSIVE newest AS (
    SELECT * FROM raster_tiles WHERE sound
    QUALIFY row_number() OVER (PARTITION BY dataset_id, var_name, obs_date, tile_id ORDER BY landed_at DESC,
        raster_id DESC) = 1
),
levels AS (
    SELECT dataset_id, var_name, obs_date, tile_id, 0 AS level_no, (k // side)::INT AS iy, (k % side)::INT AS ix,
           v::DOUBLE AS val, side
    FROM (SELECT *, unnest(unpadded) AS v, generate_subscripts(unpadded, 1) - 1 AS k FROM newest)
    WHERE NOT isnan(v) AND v IS DISTINCT FROM sentinel
    UNION ALL
    SELECT dataset_id, var_name, obs_date, tile_id, level_no + 1, iy // 2, ix // 2, avg(val), (side + 1) // 2
    FROM levels WHERE side > 1 GROUP BY ALL
)
SELECT * EXCLUDE (side) FROM levels WHERE level_no > 0
