-- The stored samples with a row per population. `hundredths` is the rounded percentage times 100.
SELECT *, count * 100 / nullif(total_count, 0) AS share, round_even(share * 100, 0) AS hundredths
FROM totalled_samples
UNPIVOT INCLUDE NULLS (count FOR population IN (b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte))
