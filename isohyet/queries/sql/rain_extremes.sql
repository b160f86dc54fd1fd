SELECT scene, lat, lon, year(obs_date)::INT AS obs_year, count(*)::INT AS n_days,
       (count(*) FILTER (val >= 1))::INT AS wet_days,
       sum(val) AS total_mm, max(val) AS max_1day, max(five_days) AS max_5day
FROM (
    SELECT *, if(count(*) OVER w = 5, sum(val) OVER w, NULL) AS five_days FROM rain
    WINDOW w AS (PARTITION BY scene, lat, lon ORDER BY obs_date RANGE BETWEEN INTERVAL 4 DAY PRECEDING AND CURRENT ROW)
)
GROUP BY ALL
