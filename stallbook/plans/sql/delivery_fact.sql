-- Each delivered item with lead times and coordinates.
SELECT * EXCLUDE (dlv_km) FROM (${delivery_distance_export})
