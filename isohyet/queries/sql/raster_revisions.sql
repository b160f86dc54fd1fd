WITH versions AS (
    SELECT raster_id, masked, lag(raster_id) OVER w AS previous_id, lag(masked) OVER w AS earlier
    FROM (SELECT *, [if(isnan(v) OR v = sentinel, NULL, v::DOUBLE) FOR v IN pixels] AS masked FROM rasters WHERE sound
        AND known)
    WINDOW w AS (PARTITION BY dataset_id, var_name, obs_date, west, north, px_deg, n_rows, n_cols ORDER BY landed_at,
        raster_id)
)
SELECT raster_id, previous_id, count(b) FILTER (a IS NULL) AS n_gained, count(a) FILTER (b IS NULL) AS n_lost,
       count(*) FILTER (a != b) AS n_changed, max(abs(a - b)) AS max_change
FROM (SELECT raster_id, previous_id, unnest(earlier) AS a,
    unnest(masked) AS b FROM versions WHERE previous_id IS NOT NULL)
GROUP BY ALL
