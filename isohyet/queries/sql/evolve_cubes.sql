SELECT dataset_id, scene, new_end AS axis_end, (new_end - old_end)::INT AS days_added,
       old_vars || added_vars AS var_names, added_vars,
       (new_end - axis_start + 1) * len(lats) * len(lons) * len(old_vars || added_vars) AS n_slots
FROM (
    SELECT dataset_id, scene, lats, lons, axis_start, axis_end AS old_end, var_names AS old_vars,
           if(last_day > axis_end, last_day + 365, axis_end) AS new_end,
           coalesce([v.var_name FOR v IN vars IF NOT list_contains(var_names, v.var_name)], []) AS added_vars
    FROM cube_stores LEFT JOIN settings USING (dataset_id)
)
