SELECT cohort_id, sample_id AS "sample", total_count, population, count, hundredths / 100 AS percentage
FROM matched_cells
