SELECT src_row, project_id, subject_id, sample_id, condition, age, sex, treatment, response, sample_type,
       time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte, loadable
FROM typed_lines
