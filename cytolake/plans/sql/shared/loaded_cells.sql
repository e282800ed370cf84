-- The samples after a load, with a row per population.
SELECT *, round_even(count * 100 / nullif(total_count, 0) * 100, 0) AS hundredths
FROM (SELECT *, b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte AS total_count FROM loaded_samples)
UNPIVOT INCLUDE NULLS (count FOR population IN (b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte))
