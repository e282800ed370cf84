SELECT sample_id AS "sample", population, share, hundredths / 100 AS percentage FROM sample_cells
