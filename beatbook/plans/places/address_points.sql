SELECT * FROM counted_points
