-- Each sample id's first line, with a row per population.
SELECT *, round_even(count * 100 / nullif(total_count, 0) * 100, 0) AS hundredths
FROM first_sample_lines
UNPIVOT INCLUDE NULLS (count FOR population IN (b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte))
