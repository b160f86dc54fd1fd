WITH tried AS (
    SELECT run_date, p.dataset_id, p.scene, p.var_name, p.obs_date,
           CASE WHEN fits IS NULL THEN 'missing' WHEN fits THEN 'written' ELSE 'failed' END AS outcome, raster_id
    FROM (VALUES (DATE '2025-01-13'), (DATE '2025-01-14'), (DATE '2025-01-15')) runs(run_date)
    JOIN pending_slices p ON p.obs_date BETWEEN run_date - 70 AND run_date - lag_days
    LEFT JOIN cube_windows w
        ON p.dataset_id = w.dataset_id AND p.scene = w.scene AND p.var_name = w.var_name AND p.obs_date = w.obs_date
       AND landed_at <= run_date + INTERVAL 6 HOUR
    WHERE source_kind = 'daily_files' AND p.scene IN (SELECT scene FROM scenes)
    QUALIFY row_number() OVER (
        PARTITION BY run_date, p.dataset_id, p.scene, p.var_name, p.obs_date ORDER BY landed_at DESC,
        raster_id DESC) = 1
)
SELECT * FROM tried
QUALIFY run_date <= coalesce(
    min(if(outcome = 'failed', NULL, run_date)) OVER (PARTITION BY dataset_id, scene, var_name, obs_date), run_date)
