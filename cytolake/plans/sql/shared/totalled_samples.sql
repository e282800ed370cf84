SELECT *, b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte AS total_count FROM samples
