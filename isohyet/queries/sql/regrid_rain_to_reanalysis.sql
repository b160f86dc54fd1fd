WITH moved AS (
    SELECT scene, obs_date, -list_min([(abs(y - r.lat), -y) FOR y IN lats])[2] AS lat,
           -list_min([(abs(x - r.lon), -x) FOR x IN lons])[2] AS lon, val
    FROM rain r JOIN cube_stores c USING (scene) WHERE c.dataset_id = 'aerum'
)
SELECT scene, obs_date, lat, lon, count(*) AS n_fine, avg(m.val) AS fine_mm, 1000 * c.val::DOUBLE AS coarse_mm
FROM moved m LEFT JOIN (FROM stored WHERE dataset_id = 'aerum' AND var_name = 'rain_sum') c
    USING (scene, obs_date, lat, lon)
GROUP BY ALL
