WITH model AS (
    SELECT scene, lat, lon, count(*) AS n_train, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM edition_pairs WHERE obs_date < DATE '2024-12-15' GROUP BY ALL HAVING n_train >= 20 AND min(x) < max(x)
)
SELECT scene, lat, lon, n_train, count(y) AS n_test, slope, intercept, sqrt(avg((y - x) ** 2)) AS raw_rmse,
       sqrt(avg((y - greatest(intercept + slope * x, 0)) ** 2)) AS model_rmse
FROM model LEFT JOIN (FROM edition_pairs WHERE obs_date >= DATE '2024-12-15') USING (scene, lat, lon) GROUP BY ALL
