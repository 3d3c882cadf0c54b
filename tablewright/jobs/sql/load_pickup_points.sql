SELECT * FROM pickup_points
