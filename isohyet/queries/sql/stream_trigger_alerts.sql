SELECT site_id, raster_id, obs_date,
       pixels[[r FOR r IN range(n_rows) IF lat >= north - (r + 1) * px_deg][1] * n_cols
              + [c FOR c IN range(n_cols) IF lon < west + (c + 1) * px_deg][1] + 1] AS val
FROM sites JOIN rasters USING (dataset_id, var_name)
WHERE sound AND known AND obs_date BETWEEN coalesce(first_day, obs_date) AND coalesce(final_day, obs_date)
  AND lat >= south AND lat < north AND lon >= west AND lon < east
  AND NOT isnan(val) AND val IS DISTINCT FROM sentinel AND val::DOUBLE > threshold
