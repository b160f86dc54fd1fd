SELECT dataset_id, scene, obs_date, lat, lon, sqrt(u.val::DOUBLE ** 2 + v.val::DOUBLE ** 2) AS speed,
       if(speed = 0, NULL, (270 - degrees(atan2(v.val, u.val))) % 360) AS from_deg
FROM stored u JOIN stored v USING (dataset_id, scene, obs_date, lat, lon)
WHERE u.var_name = 'wind_u' AND v.var_name = 'wind_v' AND speed IS NOT NULL
