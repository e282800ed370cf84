SELECT *, b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte AS total_count
FROM loadable_lines
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY src_row) = 1
