SELECT * FROM loaded_samples
