-- The table after a load.
SELECT sample_id, subject_id, sample_name, sample_type, time_from_treatment_start,
       b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte, false AS added
FROM samples
UNION ALL
SELECT sample_id, subject_id, sample_name, sample_type, time_from_treatment_start,
       b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte, true
FROM first_sample_lines ANTI JOIN samples USING (sample_id)
