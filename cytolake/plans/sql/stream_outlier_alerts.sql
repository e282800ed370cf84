WITH boxes AS (
    SELECT sample_type, population,
           [v[floor(r)::INT] + (r - floor(r)) * (v[ceil(r)::INT] - v[floor(r)::INT])
            FOR r IN [least(greatest(len(v) * p + 0.5, 1), len(v)) FOR p IN [0.25, 0.75]]] AS q
    FROM (
        SELECT sample_type, population, list(hundredths ORDER BY hundredths) AS v
        FROM sample_cells
        WHERE hundredths IS NOT NULL
        GROUP BY ALL
    )
), arrivals AS (
    SELECT *, round_even(count * 100 / nullif(total_count, 0) * 100, 0) AS hundredths
    FROM (SELECT *, b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte AS total_count FROM loadable_lines)
    UNPIVOT (count FOR population IN (b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte))
)
SELECT src_row, population, sample_id, hundredths / 100 AS percentage, q[1] / 100 AS q1, q[2] / 100 AS q3,
       if(hundredths < q[1], 'low', 'high') AS side
FROM arrivals JOIN boxes USING (sample_type, population)
WHERE hundredths NOT BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
