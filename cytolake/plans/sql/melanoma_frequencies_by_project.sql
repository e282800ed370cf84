SELECT project_name, response, time_from_treatment_start, sample_id AS "sample", total_count, population, count,
       hundredths / 100 AS percentage
FROM placed_cells
WHERE condition = 'melanoma'
