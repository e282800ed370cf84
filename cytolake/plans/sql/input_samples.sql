SELECT sample_id, subject_id, sample_name, sample_type, time_from_treatment_start,
       b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte, src_row
FROM first_sample_lines
