WITH partners AS (
    SELECT l.scene, lat, lon,
           (SELECT first(y ORDER BY abs(y - lat), y DESC) FROM unnest(c.lats) AS ys(y)) AS partner_lat,
           (SELECT first(x ORDER BY abs(x - lon), x DESC) FROM unnest(c.lons) AS xs(x)) AS partner_lon
    FROM cube_stores l JOIN cube_stores c USING (scene), unnest(l.lats) AS a(lat), unnest(l.lons) AS b(lon)
    WHERE l.dataset_id = 'boreal' AND c.dataset_id = 'boreal-past'
), places AS (
    SELECT scene, lat, lon, 'boreal' AS dataset_id, lat AS source_lat, lon AS source_lon FROM partners
    UNION ALL
    SELECT scene, lat, lon, 'boreal-past', partner_lat, partner_lon FROM partners
)
SELECT p.scene, var_name, obs_date, p.lat, p.lon, val, p.dataset_id, source_lat, source_lon
FROM places p JOIN stored s
  ON s.scene = p.scene AND s.dataset_id = p.dataset_id AND s.lat = source_lat AND s.lon = source_lon
WHERE var_name IN ('wind_u', 'wind_v') AND val IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.scene, var_name, obs_date, p.lat, p.lon ORDER BY p.dataset_id) = 1
