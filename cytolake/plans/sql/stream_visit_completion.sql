WITH seen AS (
    SELECT subject_id, sample_type, time_from_treatment_start AS visit, src_row, hundredths
    FROM first_sample_cells
    WHERE population = 'cd4_t_cell' AND hundredths IS NOT NULL
    QUALIFY src_row = min(src_row) OVER (PARTITION BY subject_id, sample_type, time_from_treatment_start)
)
SELECT subject_id, sample_type, greatest(a.src_row, b.src_row, c.src_row) AS completed_src_row,
       a.hundredths / 100 AS cd4_baseline, (b.hundredths - a.hundredths) / 100 AS delta_7,
       (c.hundredths - a.hundredths) / 100 AS delta_14
FROM seen a JOIN seen b USING (subject_id, sample_type) JOIN seen c USING (subject_id, sample_type)
WHERE a.visit = 0 AND b.visit = 7 AND c.visit = 14
