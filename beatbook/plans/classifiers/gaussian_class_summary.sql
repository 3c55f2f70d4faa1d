SELECT * FROM class_moments
