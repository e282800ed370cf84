SELECT * FROM melanoma_counts
