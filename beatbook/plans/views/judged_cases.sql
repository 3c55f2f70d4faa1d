SELECT * FROM logged_cases WHERE label IS NOT NULL AND prediction IS NOT NULL
