SELECT * FROM placed_samples WHERE age BETWEEN 50 AND 79
