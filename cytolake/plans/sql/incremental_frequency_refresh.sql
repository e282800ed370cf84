SELECT sample_id AS "sample", total_count, population, count, hundredths / 100 AS percentage,
       c.added OR s.added AS added
FROM loaded_cells c JOIN loaded_subjects s USING (subject_id)
