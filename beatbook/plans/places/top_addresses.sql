SELECT point_no::INTEGER AS point_no, address, x, y, incidents FROM counted_points WHERE point_no <= 25
