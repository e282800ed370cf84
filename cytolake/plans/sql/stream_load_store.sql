SELECT sample_id, subject_id, sample_type, time_from_treatment_start,
       b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte, response, project_name
FROM loaded_samples s JOIN loaded_subjects USING (subject_id) LEFT JOIN loaded_projects USING (project_id)
WHERE s.added
