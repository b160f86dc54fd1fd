SELECT dataset_id, scene, var_name, obs_date, count(*) AS n_cells, count(val) AS n_valid,
       weighted_avg(val::DOUBLE, cos(radians(lat))) AS area_mean, min(val) AS val_min, max(val) AS val_max
FROM stored GROUP BY ALL
