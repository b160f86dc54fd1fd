SELECT raster_id, north - (k // n_cols + 0.5::DOUBLE) * px_deg AS lat,
       west + (k % n_cols + 0.5::DOUBLE) * px_deg AS lon,
       dataset_id, var_name, obs_date, if(isnan(v) OR v = sentinel, NULL, v) AS val
FROM (SELECT * EXCLUDE (pixels), unnest(pixels) AS v,
    generate_subscripts(pixels, 1) - 1 AS k FROM rasters WHERE sound AND known)
