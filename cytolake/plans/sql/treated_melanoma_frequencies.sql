SELECT project_name, response, condition, sample_type, time_from_treatment_start,
       sample_id AS "sample", total_count, population, count, hundredths / 100 AS percentage
FROM placed_cells SEMI JOIN treated_melanoma USING (sample_id)
