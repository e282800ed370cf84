SELECT cohort_id, sample_id AS "sample", b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte AS total_count,
       b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
FROM matches
