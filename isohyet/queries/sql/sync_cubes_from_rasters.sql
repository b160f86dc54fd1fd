WITH chosen AS (
    SELECT w.*
    FROM raster_windows w JOIN published_days USING (dataset_id, var_name, obs_date)
    ANTI JOIN ledger_days USING (dataset_id, scene, var_name, obs_date)
    WHERE source_kind = 'daily_files'
    QUALIFY row_number() OVER (PARTITION BY dataset_id, scene, var_name, obs_date ORDER BY landed_at DESC,
        raster_id DESC) = 1
),
axes AS (
    SELECT dataset_id, scene, lats, lons FROM cube_stores
    UNION ALL
    SELECT dataset_id, scene, first(kept_lats ORDER BY obs_date, raster_id),
           first(kept_lons ORDER BY obs_date, raster_id)
    FROM chosen ANTI JOIN cube_stores USING (dataset_id, scene) WHERE sound GROUP BY ALL
),
cells AS (
    SELECT *, unnest(range(len(lats) * len(lons))) AS k
    FROM chosen JOIN axes USING (dataset_id, scene)
    WHERE sound AND len(kept_lats) = len(lats) AND len(kept_lons) = len(lons)
      AND list_bool_and([abs(p[1] - p[2]) <= 1e-6 + 1e-5 * abs(p[2])
          FOR p IN list_zip(kept_lats || kept_lons, lats || lons)])
)
SELECT dataset_id, scene, var_name, obs_date, lats[iy] AS lat, lons[ix] AS lon,
       if(isnan(v) OR v = sentinel, NULL, v) AS val
FROM (SELECT *, k // len(lons) + 1 AS iy, k % len(lons) + 1 AS ix,
    pixels[kept_rows[iy] * n_cols + kept_cols[ix] + 1] AS v FROM cells)
