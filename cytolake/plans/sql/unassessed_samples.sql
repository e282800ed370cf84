SELECT * FROM placed_samples WHERE response IS NULL
