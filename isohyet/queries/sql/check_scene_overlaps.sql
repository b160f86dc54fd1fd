SELECT dataset_id, var_name, a.scene AS scene_a, b.scene AS scene_b, count(*) AS n_shared,
       count(*) FILTER (a.val IS DISTINCT FROM b.val) AS n_differ,
       min(obs_date) FILTER (a.val IS DISTINCT FROM b.val) AS first_differ,
       max(abs(a.val::DOUBLE - b.val::DOUBLE)) AS max_diff
FROM stored a JOIN stored b USING (dataset_id, var_name, obs_date, lat, lon) WHERE a.scene < b.scene GROUP BY ALL
