SELECT * EXCLUDE (feed, fits) FROM pending_field_cells WHERE feed = 'hourly' AND fits
