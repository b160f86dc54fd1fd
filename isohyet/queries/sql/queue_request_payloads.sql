SELECT dataset_id, scene, var_name, month_start,
       if(queue_field IS NULL OR queue_statistic IS NULL, 'error', 'ok') AS status, day_list, area,
       if(status = 'ok',
          json_object('product_type', 'reanalysis', 'variable', [queue_field], 'daily_statistic', queue_statistic,
                      'time_zone', 'utc+00:00', 'frequency', '1_hourly', 'year', [strftime(month_start, '%Y')],
                      'month', [strftime(month_start, '%m')], 'day', day_list, 'area', area)::VARCHAR,
          NULL) AS request_json
FROM (
    SELECT dataset_id, scene, var_name, queue_field, queue_statistic,
           date_trunc('month', obs_date)::DATE AS month_start,
           [north, west, south, east] AS area, list(strftime(obs_date, '%d') ORDER BY obs_date) AS day_list
    FROM pending_slices JOIN scenes USING (scene) WHERE source_kind = 'queue' GROUP BY ALL
)
