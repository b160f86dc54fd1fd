-- Steps that the other statements in this folder build on. Everything is as of 2025-01-15, and is spelled
-- out pixel by pixel and day by day, so that it shares no shortcuts with the Spark code it is compared with.
WITH settings AS (
    SELECT *, least(DATE '2025-01-15' - lag_days, end_date) AS last_day, coalesce(tile_size_deg, 10) AS tile_size
    FROM datasets
),
variables AS (
    SELECT * EXCLUDE (vars), unnest(vars, recursive := true), generate_subscripts(vars, 1) AS var_no FROM settings
),
published_days AS (
    SELECT *, unnest(generate_series(start_date, last_day, INTERVAL 1 DAY))::DATE AS obs_date FROM variables
),
ledger_days AS (
    SELECT dataset_id, scene, var_name, unnest(written_days) AS obs_date, 'written' AS status FROM ledgers
    UNION ALL
    SELECT dataset_id, scene, var_name, unnest(missing_days), 'missing' FROM ledgers
),
pending_slices AS (
    SELECT p.*, c.scene
    FROM published_days p JOIN cube_stores c USING (dataset_id)
    ANTI JOIN ledger_days USING (dataset_id, scene, var_name, obs_date)
),
span_days AS (
    SELECT dataset_id, scene, var_name, obs_date, coalesce(status, 'gap') AS status
    FROM (
        SELECT *, unnest(generate_series(list_min(written_days), list_max(written_days),
                   INTERVAL 1 DAY))::DATE AS obs_date
        FROM ledgers
    ) LEFT JOIN ledger_days USING (dataset_id, scene, var_name, obs_date)
),
span_runs AS (
    SELECT dataset_id, scene, var_name, status, min(obs_date) AS run_start, max(obs_date) AS run_end, count(*) AS n_days
    FROM (
        SELECT *, obs_date - (row_number()
                   OVER (PARTITION BY dataset_id, scene, var_name, status ORDER BY obs_date))::INT AS run
        FROM span_days
    )
    GROUP BY dataset_id, scene, var_name, status, run
),
written_spans AS (
    SELECT dataset_id, scene, var_name, min(obs_date) AS first_written, max(obs_date) AS last_written,
           count(*) FILTER (status = 'written') AS n_written, count(*) FILTER (status = 'gap') AS n_gaps,
           min(obs_date) FILTER (status = 'gap') AS first_gap, max(obs_date) FILTER (status = 'gap') AS last_gap,
           (DATE '2025-01-15' - any_value(lag_days) - max(obs_date))::INT AS lateness
    FROM span_days JOIN datasets USING (dataset_id)
    GROUP BY ALL
),
audited_series AS (
    SELECT *
    FROM (SELECT DISTINCT dataset_id, scene FROM ledgers) JOIN variables USING (dataset_id)
    LEFT JOIN written_spans USING (dataset_id, scene, var_name)
),
grid_steps AS (
    SELECT dataset_id, first(abs(lats[1] - lats[2]) ORDER BY scene_num, scene) AS step
    FROM cube_stores JOIN scenes USING (scene) WHERE len(lats) > 1 GROUP BY ALL
),
stored AS (SELECT * REPLACE (if(isnan(val), NULL, val) AS val) FROM cube_cells),
rain AS (SELECT * FROM stored WHERE dataset_id = 'mizzle' AND var_name = 'rain' AND val IS NOT NULL),
edition_pairs AS (
    SELECT scene, obs_date, lat, lon, o.val::DOUBLE AS x, n.val::DOUBLE AS y
    FROM rain o JOIN stored n USING (scene, obs_date, lat, lon)
    WHERE n.dataset_id = 'mizzle-v2' AND n.var_name = 'rain_gauge' AND n.val IS NOT NULL
),
site_cells AS (
    SELECT s.* EXCLUDE (lat, lon), axis_start, axis_end, var_names,
           -list_min([(abs(y - s.lat), -y) FOR y IN lats])[2] AS lat,
           -list_min([(abs(x - s.lon), -x) FOR x IN lons])[2] AS lon
    FROM sites s JOIN cube_stores USING (dataset_id, scene)
    WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
),
rasters AS (
    SELECT r.*, r.west + n_cols * px_deg AS east, r.north - n_rows * px_deg AS south,
           coalesce(len(pixels) = n_rows::BIGINT * n_cols, false) AS sound,
           coalesce(d.nodata, nodata_tag)::FLOAT AS sentinel, d.tile_size, d.product IS NOT NULL AS known
    FROM (SELECT DISTINCT ON (raster_id) * FROM day_rasters) r LEFT JOIN settings d USING (dataset_id)
),
raster_windows AS (
    SELECT r.*, s.scene,
           [i FOR i IN range(n_rows) IF r.north - i * px_deg > s.south
               AND r.north - (i + 1) * px_deg < s.north] AS kept_rows,
           [i FOR i IN range(n_cols) IF r.west + i * px_deg < s.east
               AND r.west + (i + 1) * px_deg > s.west] AS kept_cols,
           [r.north - (i + 0.5::DOUBLE) * px_deg FOR i IN kept_rows] AS kept_lats,
           [r.west + (i + 0.5::DOUBLE) * px_deg FOR i IN kept_cols] AS kept_lons
    FROM rasters r JOIN scenes s ON r.west < s.east AND r.east > s.west AND r.south < s.north AND r.north > s.south
),
cube_windows AS (
    SELECT w.*, lats, lons, len(kept_lats) = len(lats) AND len(kept_lons) = len(lons) AS same_size,
           list_zip(kept_lats || kept_lons, lats || lons) AS pairs,
           sound AND same_size AND list_bool_and([abs(p[1] - p[2]) <= 1e-6 + 1e-5 * abs(p[2]) FOR p IN pairs]) AS fits,
           [v FOR v IN flatten([[pixels[r * n_cols + c + 1] FOR c IN kept_cols] FOR r IN kept_rows])
              IF NOT isnan(v) AND v IS DISTINCT FROM sentinel] AS valid
    FROM raster_windows w JOIN cube_stores USING (dataset_id, scene)
),
newest_windows AS (
    SELECT * FROM cube_windows
    QUALIFY row_number() OVER (PARTITION BY dataset_id, scene, var_name, obs_date ORDER BY landed_at DESC,
        raster_id DESC) = 1
),
raster_outcomes AS (
    SELECT dataset_id, scene, var_name, obs_date,
           CASE WHEN status IS NOT NULL THEN 'skipped' WHEN fits IS NULL THEN 'missing'
                WHEN fits THEN 'written' ELSE 'failed' END AS outcome
    FROM published_days JOIN cube_stores USING (dataset_id) JOIN scenes USING (scene)
    LEFT JOIN ledger_days USING (dataset_id, scene, var_name, obs_date)
    LEFT JOIN newest_windows USING (dataset_id, scene, var_name, obs_date)
    WHERE source_kind = 'daily_files'
),
tile_grid AS (
    SELECT tile_size, x::INT AS tile_west, y::INT AS tile_south,
           printf('%s%02d%s%03d', if(y < 0, 's', 'n'), abs(y), if(x < 0, 'w', 'e'), abs(x)) AS tile_id
    FROM (SELECT DISTINCT tile_size FROM settings), range(-180, 180) xs(x), range(-180, 90) ys(y)
    WHERE x % tile_size = 0 AND y % tile_size = 0 AND y + tile_size > -90
),
raster_tiles AS (
    SELECT *, round_even(tile_size / px_deg, 0)::INT AS side,
           round_even((north - (tile_south + tile_size)) / px_deg, 0)::INT AS row_0,
           round_even((tile_west - west) / px_deg, 0)::INT AS col_0,
           flatten([[if(r BETWEEN 0 AND n_rows - 1 AND c BETWEEN 0 AND n_cols - 1, pixels[r * n_cols + c + 1], NULL)
                     FOR c IN range(col_0, col_0 + side)] FOR r IN range(row_0, row_0 + side)]) AS unpadded,
           [coalesce(v, sentinel, 0) FOR v IN unpadded] AS padded,
           [if(isnan(v) OR v = sentinel, NULL, v) FOR v IN padded] AS masked,
           list_bool_and([v = coalesce(sentinel, 'NaN'::FLOAT) FOR v IN padded]) AS is_empty
    FROM (
        SELECT *, unnest(range(floor(west / tile_size)::INT, ceil(east / tile_size)::INT)) * tile_size AS tile_west
        FROM (SELECT *, unnest(range(floor(south / tile_size)::INT,
            ceil(north / tile_size)::INT)) * tile_size AS tile_south FROM rasters)
    ) JOIN tile_grid USING (tile_size, tile_west, tile_south)
),
tile_saves AS (
    SELECT o.*, dataset_id, tile_size, parts[3] AS var_name, parts[4] AS tile_id,
           try_strptime(regexp_extract(object_key, '_([0-9]{8})_.{7}\.tif$', 1), '%Y%m%d')::DATE AS obs_date
    FROM (SELECT *, string_split(object_key, '/') AS parts FROM archive_objects) o
    JOIN settings ON parts[1] = product AND parts[2] = edition
    WHERE regexp_full_match(tile_id, '[ns][0-9]{2}[ew][0-9]{3}') AND year(obs_date) > 0
      AND object_key = concat_ws('/', product, edition, var_name, tile_id,
                                 concat_ws('_', product, var_name, strftime(obs_date, '%Y%m%d'), tile_id)) || '.tif'
),
marker_saves AS (
    SELECT dataset_id, parts[4] AS var_name, try_strptime(parts[5], '%Y%m%d.json')::DATE AS obs_date,
           if(json_type(body) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(body, '$[*]')), body ->> '$[*]',
               NULL) AS tile_ids
    FROM (SELECT string_split(object_key, '/') AS parts,
        if(json_valid(json_text), json_text, 'null') AS body FROM archive_objects)
    JOIN settings ON parts[1] = product AND parts[2] = edition
    WHERE len(parts) = 5 AND parts[3] = '_empty' AND regexp_full_match(parts[5], '[0-9]{8}\.json')
        AND year(obs_date) > 0
),
tile_states AS (
    SELECT dataset_id, var_name, obs_date, tile_id, max(state) AS state
    FROM (
        SELECT dataset_id, var_name, obs_date, tile_id, 'published' AS state FROM tile_saves
        UNION ALL
        SELECT dataset_id, var_name, obs_date, unnest(tile_ids), 'empty' FROM marker_saves
    )
    GROUP BY ALL
),
requests AS (
    SELECT r.*, tile_size,
           if(len(var_names) > 0, var_names, [v.var_name FOR v IN vars]) AS asked,
           least(final_day, run_date - lag_days, end_date) AS range_end,
           greatest(coalesce(first_day, range_end), start_date) AS range_start,
           [greatest(floor(bbox.west / tile_size) * tile_size, -180),
               greatest(floor(bbox.south / tile_size) * tile_size, -90),
            least(ceil(bbox.east / tile_size) * tile_size, 180),
            least(ceil(bbox.north / tile_size) * tile_size, 90)] AS snapped,
           CASE WHEN product IS NULL THEN 'unknown_dataset'
                WHEN source_override NOT IN ('daily_files', 'queue', 'mirror', 'analysis',
                    'reforecast') THEN 'unknown_source'
                WHEN out_format IS DISTINCT FROM 'tiles' AND coalesce(len(scene_names), 0) = 0 THEN 'no_scene'
                WHEN out_format IS DISTINCT FROM 'tiles'
                     AND NOT list_has_all((SELECT coalesce(list(scene), []) FROM scenes),
                         scene_names) THEN 'unknown_scene'
                WHEN NOT list_has_all([v.var_name FOR v IN vars], asked) THEN 'unknown_variable'
                WHEN range_start > range_end THEN 'empty_range'
                ELSE 'ok' END AS verdict
    FROM run_requests r LEFT JOIN settings USING (dataset_id)
),
request_tiles AS (
    SELECT r.*, tile_id, tile_west, tile_south
    FROM requests r JOIN tile_grid USING (tile_size)
    WHERE out_format = 'tiles' AND snapped[1] < snapped[3] AND snapped[2] < snapped[4]
      AND tile_west < snapped[3] AND tile_west + tile_size > snapped[1]
      AND tile_south < snapped[4] AND tile_south + tile_size > snapped[2]
),
fetches AS (
    SELECT DISTINCT ON (fetch_id) *, coalesce(http_status, 0) NOT IN (200, 404) AS failed FROM granule_fetches
),
merged_days AS (
    SELECT dataset_id, scene, var_name, obs_date, max(status) AS status
    FROM (
        FROM ledger_days
        UNION ALL
        SELECT dataset_id, scene, var_name, day,
               if(http_status = 200 AND list_contains(got_days, day), 'written', 'missing')
        FROM fetches, unnest(asked_days) days(day) WHERE NOT failed
    )
    GROUP BY ALL
),
mirror AS (
    SELECT DISTINCT * REPLACE (if(lon >= 180, lon - 360, lon) AS lon, if(isnan(val), NULL, val) AS val)
               FROM mirror_fields
),
mirror_hours AS (
    SELECT *, (valid_time - to_hours(shift_hours))::DATE AS obs_date
    FROM mirror, (VALUES (0), (1)) shifts(shift_hours) WHERE cadence = 'hourly'
),
mirror_days AS (
    SELECT dataset_id, field_name, shift_hours, obs_date, lat, lon, count(*) AS n_hours,
           max(val) AS day_max, avg(val) AS day_mean, coalesce(sum(val), 0) AS day_sum
    FROM mirror_hours SEMI JOIN (
        SELECT dataset_id, field_name, shift_hours,
               obs_date FROM mirror_hours GROUP BY ALL HAVING count(DISTINCT valid_time) = 24
    ) USING (dataset_id, field_name, shift_hours, obs_date)
    GROUP BY ALL
),
reduced_values AS (
    SELECT v.*, obs_date, lat, lon, n_hours,
           (CASE hourly_statistic WHEN 'max' THEN day_max WHEN 'mean' THEN day_mean ELSE day_sum END)::FLOAT AS val
    FROM variables v JOIN mirror_days m ON v.dataset_id = m.dataset_id AND hourly_field = field_name
    WHERE hourly_statistic IN ('max', 'mean', 'sum') AND shift_hours = (hourly_statistic = 'sum')::INT
),
ready_values AS (
    SELECT v.*, valid_time::DATE AS obs_date, lat, lon, val
    FROM variables v JOIN mirror m ON v.dataset_id = m.dataset_id AND daily_field = field_name AND cadence = 'daily'
),
forecasts AS (
    SELECT DISTINCT * REPLACE (if(lon >= 180, lon - 360, lon) AS lon, if(isnan(val), NULL, val) AS val),
           cycle_time + to_hours(step_hours) AS valid_time
    FROM forecast_fields
),
forecast_samples AS (
    SELECT *, if(source_kind = 'analysis', cycle_time, valid_time - INTERVAL 1 HOUR)::DATE AS obs_date
    FROM forecasts JOIN variables USING (dataset_id, source_file, file_field)
    WHERE source_kind = 'reforecast' OR (source_kind = 'analysis' AND step_hours = 0)
),
analysis_slots AS (
    SELECT dataset_id, var_name, lat, lon,
           unnest(generate_series(first_day, final_day, INTERVAL 1 DAY))::DATE AS obs_date
    FROM (
        SELECT DISTINCT dataset_id, var_name, lat, lon, min(obs_date) OVER w AS first_day,
               max(obs_date) OVER w AS final_day
        FROM forecast_samples WHERE source_kind = 'analysis'
        WINDOW w AS (PARTITION BY dataset_id, var_name, date_trunc('month', obs_date))
    )
),
field_values AS (
    SELECT 'hourly' AS feed, dataset_id, var_name, obs_date, lat, lon, val FROM reduced_values WHERE daily_field IS NULL
    UNION ALL
    SELECT 'daily', dataset_id, var_name, obs_date, lat, lon, val FROM ready_values
    UNION ALL
    SELECT 'analysis', dataset_id, var_name, obs_date, lat, lon, avg(val)::FLOAT
    FROM analysis_slots LEFT JOIN forecast_samples USING (dataset_id, var_name, obs_date, lat, lon) GROUP BY ALL
    UNION ALL
    SELECT 'reforecast', dataset_id, var_name, obs_date, lat, lon, avg(val)::FLOAT
    FROM forecast_samples SEMI JOIN (
        SELECT dataset_id, var_name, obs_date FROM forecast_samples WHERE source_kind = 'reforecast'
        GROUP BY ALL HAVING count(DISTINCT (cycle_time, step_hours)) = 24
    ) USING (dataset_id, var_name, obs_date)
    GROUP BY ALL
),
pending_field_cells AS (
    SELECT feed, dataset_id, scene, var_name, obs_date, lat, lon, val,
           bool_and(lats IS NULL OR (list_contains(lats, lat) AND list_contains(lons, lon)))
               OVER (PARTITION BY feed, dataset_id, scene, var_name, obs_date) AS fits
    FROM field_values SEMI JOIN published_days USING (dataset_id, var_name, obs_date)
    JOIN scenes ON lat BETWEEN south AND north AND lon BETWEEN west AND east
    ANTI JOIN ledger_days USING (dataset_id, scene, var_name, obs_date)
    LEFT JOIN cube_stores USING (dataset_id, scene)
)
