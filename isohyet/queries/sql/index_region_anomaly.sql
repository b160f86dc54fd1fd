WITH months AS (
    SELECT scene, date_trunc('month', obs_date)::DATE AS month_start,
           weighted_avg(val::DOUBLE, cos(radians(lat))) AS area_mean
    FROM stored JOIN scenes USING (scene)
    WHERE dataset_id = 'aerum' AND var_name = 'temp_mean' AND scene_kind = 'index' AND val IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT obs_date) >= 20
),
anomalies AS (
    SELECT *, if(count(*) OVER w > 1, area_mean - avg(area_mean) OVER w, NULL) AS anomaly
    FROM months WINDOW w AS (PARTITION BY scene, month(month_start))
)
SELECT a.*, (p.anomaly + a.anomaly + n.anomaly) / 3 AS running_anomaly
FROM anomalies a
LEFT JOIN anomalies p ON p.scene = a.scene AND p.month_start = a.month_start - INTERVAL 1 MONTH
LEFT JOIN anomalies n ON n.scene = a.scene AND n.month_start = a.month_start + INTERVAL 1 MONTH
