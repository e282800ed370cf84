SELECT src_row, age, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM typed_lines
