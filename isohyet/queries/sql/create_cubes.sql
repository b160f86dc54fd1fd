SELECT dataset_id, scene, raster_id AS sample_id, kept_lats AS lats, kept_lons AS lons, start_date AS axis_start,
       coalesce(end_date, DATE '2025-01-15' + 365) AS axis_end,
       [v.var_name FOR v IN vars] AS var_names, [coalesce(v.units, '') FOR v IN vars] AS var_units
FROM raster_windows JOIN datasets USING (dataset_id) WHERE sound
QUALIFY row_number() OVER (PARTITION BY dataset_id, scene ORDER BY obs_date, raster_id) = 1
