SELECT *
FROM placed_samples
WHERE condition = 'melanoma' AND treatment = 'miraclib' AND sample_type = 'PBMC' AND age BETWEEN 50 AND 79
