SELECT dataset_id, url, count(*) AS n_slices, count(DISTINCT scene) AS n_scenes, min(obs_date) AS first_day,
       max(obs_date) AS final_day
FROM (
    SELECT *, strftime(obs_date, '%Y') AS y, strftime(obs_date, '%m') AS m, strftime(obs_date, '%d') AS d,
           CASE source_kind
               WHEN 'daily_files' THEN replace(replace(replace(url_template, '{year}', y), '{month:02d}', m),
                   '{day:02d}', d)
               WHEN 'analysis' THEN base_url || '/' || y || '/' || y || m || '/' || source_file || '.gdas.' || y || m
                   || '.grib2'
               WHEN 'reforecast' THEN base_url || '/' || y || '/' || source_file || '.gdas.' || y || m || '.grb2'
           END AS url
    FROM pending_slices
)
WHERE url IS NOT NULL GROUP BY ALL
