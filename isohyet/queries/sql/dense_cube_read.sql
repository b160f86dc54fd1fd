WITH slots AS (
    SELECT dataset_id, scene, var_name, day::DATE AS obs_date, iy::INT AS iy, ix::INT AS ix, lats[iy + 1] AS lat,
           lons[ix + 1] AS lon
    FROM cube_stores, unnest(var_names) names(var_name), unnest(range(len(lats))) ys(iy),
    unnest(range(len(lons))) xs(ix),
         generate_series(DATE '2024-12-28', DATE '2025-01-12', INTERVAL 1 DAY) days(day)
    WHERE day BETWEEN axis_start AND axis_end
)
SELECT * FROM slots LEFT JOIN stored USING (dataset_id, scene, var_name, obs_date, lat, lon)
