WITH spells AS (
    SELECT scene, lat, lon, min(obs_date) AS spell_start, max(obs_date) AS spell_end, count(*)::INT AS n_days
    FROM (SELECT *, obs_date - (row_number() OVER (PARTITION BY scene, lat, lon ORDER BY obs_date))::INT AS run
        FROM rain WHERE val < 1)
    GROUP BY scene, lat, lon, run HAVING n_days >= 7
)
SELECT s.*, r.val IS NOT NULL AS ended_by_rain
FROM spells s LEFT JOIN rain r ON s.scene = r.scene AND s.lat = r.lat AND s.lon = r.lon AND r.obs_date = spell_end + 1
