SELECT raster_id, scene, dataset_id, len(kept_lats)::INT AS n_lats, len(kept_lons)::INT AS n_lons,
       CASE WHEN NOT sound THEN 'broken' WHEN NOT same_size THEN 'wrong_size' WHEN NOT fits THEN 'off_grid'
            WHEN list_max([abs(p[1] - p[2]) FOR p IN pairs]) > 1e-9 THEN 'snapped' ELSE 'exact' END AS verdict
FROM cube_windows
