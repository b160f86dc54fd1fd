SELECT dataset_id, var_name, obs_date, lat, lon, val FROM reduced_values WHERE n_hours = 24
