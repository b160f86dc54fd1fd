SELECT *
FROM (
    SELECT dataset_id, scene, year(obs_date)::INT AS run_year,
           count(*) FILTER (outcome = 'skipped') AS n_skipped, count(*) FILTER (outcome = 'written') AS n_written,
           count(*) FILTER (outcome = 'missing') AS n_missing, count(*) FILTER (outcome = 'failed') AS n_failed
    FROM raster_outcomes GROUP BY ALL
)
QUALIFY run_year <= coalesce(min(if(n_failed > 0, run_year, NULL)) OVER (PARTITION BY dataset_id, scene), run_year)
