WITH nearest AS (
    SELECT site_id, s.dataset_id, var_name, first_day, final_day,
           first(c.lat ORDER BY abs(c.lat - s.lat), c.lat DESC) AS lat,
           first(c.lon ORDER BY abs(c.lon - s.lon), c.lon DESC) AS lon
    FROM sites s JOIN variables USING (dataset_id, var_name) JOIN scenes USING (scene)
    JOIN (SELECT DISTINCT dataset_id, field_name, lat, lon FROM mirror WHERE cadence = 'hourly') c
        ON c.dataset_id = s.dataset_id AND field_name = hourly_field AND c.lat BETWEEN south AND north
            AND c.lon BETWEEN west AND east
    WHERE hourly_statistic = 'sum' AND s.lat IS NOT NULL AND s.lon IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, obs_date, lat AS cell_lat, lon AS cell_lon, val AS day_sum
FROM nearest JOIN reduced_values USING (dataset_id, var_name, lat, lon)
WHERE obs_date BETWEEN coalesce(first_day, obs_date) AND coalesce(final_day, obs_date)
