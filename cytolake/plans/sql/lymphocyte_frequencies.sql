SELECT sample_id AS "sample", total_count, population, count,
       round_even(count * 100 / nullif(total_count, 0) * 100, 0) / 100 AS percentage
FROM (
    SELECT *, b_cell + cd8_t_cell + cd4_t_cell + nk_cell AS total_count
    FROM samples SEMI JOIN subjects USING (subject_id)
)
UNPIVOT INCLUDE NULLS (count FOR population IN (b_cell, cd8_t_cell, cd4_t_cell, nk_cell))
