SELECT * FROM {grid_alerts} WHERE prob IS NOT NULL
