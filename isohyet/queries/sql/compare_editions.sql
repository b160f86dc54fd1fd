SELECT scene, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n_pairs, avg(y - x) AS bias,
       sqrt(avg((y - x) ** 2)) AS rmse, count(*) FILTER ((x >= 1) != (y >= 1)) AS n_wet_flips
FROM edition_pairs GROUP BY ALL
