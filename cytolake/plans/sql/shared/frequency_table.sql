SELECT sample_id AS "sample", total_count, population, count, hundredths / 100 AS percentage
FROM sample_cells SEMI JOIN subjects USING (subject_id)
