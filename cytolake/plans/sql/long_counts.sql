SELECT sample_id AS "sample", population, count FROM sample_cells
