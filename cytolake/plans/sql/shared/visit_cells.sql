-- Per subject and time, the lowest-id PBMC sample that has percentages.
SELECT *
FROM sample_cells
WHERE sample_type = 'PBMC' AND time_from_treatment_start IS NOT NULL AND hundredths IS NOT NULL
QUALIFY sample_id = min(sample_id) OVER (PARTITION BY subject_id, time_from_treatment_start)
