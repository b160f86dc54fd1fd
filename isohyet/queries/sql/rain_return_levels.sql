SELECT scene, lat, lon, n_years, mean - 0.5772156649 * scale_mm AS location_mm, scale_mm,
       location_mm - scale_mm * ln(-ln(0.9)) AS level_10y, location_mm - scale_mm * ln(-ln(0.98)) AS level_50y
FROM (
    SELECT scene, lat, lon, count(*)::INT AS n_years, avg(wettest) AS mean,
           stddev_samp(wettest) * sqrt(6) / pi() AS scale_mm
    FROM (SELECT scene, lat, lon, year(obs_date), max(val) AS wettest FROM rain GROUP BY ALL HAVING count(*) >= 300)
    GROUP BY ALL HAVING n_years >= 3
)
