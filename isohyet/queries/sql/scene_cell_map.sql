SELECT dataset_id, scene, lat, lon, lat BETWEEN south AND north AND lon BETWEEN west AND east AS centre_inside,
       (least(lon + 0.125, east) - greatest(lon - 0.125, west)) * (least(lat + 0.125, north) - greatest(lat - 0.125,
           south)) * 16 AS area_share
FROM (SELECT DISTINCT dataset_id, lat, lon FROM mirror)
JOIN scenes ON lon + 0.125 > west AND lon - 0.125 < east AND lat + 0.125 > south AND lat - 0.125 < north
