SELECT * FROM placed_samples
