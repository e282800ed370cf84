-- The samples whose subject and project are stored.
SELECT sample_id, sample_name, sample_type, time_from_treatment_start,
       b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte,
       subject_id, subject_name, condition, age, sex, treatment, response, project_id, project_name
FROM samples JOIN subjects USING (subject_id) JOIN projects USING (project_id)
