SELECT sample_id AS "sample", total_count, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM totalled_samples
