WITH starts AS (
    SELECT *
    FROM sample_cells
    WHERE time_from_treatment_start = 0 AND hundredths IS NOT NULL
    QUALIFY sample_id = min(sample_id) OVER (PARTITION BY subject_id, sample_type)
)
SELECT s.sample_id, population, subject_id, s.time_from_treatment_start, s.hundredths / 100 AS percentage,
       b.sample_id AS baseline_sample_id, b.hundredths / 100 AS baseline_pct,
       (s.hundredths - b.hundredths) / 100 AS change
FROM sample_cells s LEFT JOIN starts b USING (subject_id, sample_type, population)
WHERE s.time_from_treatment_start > 0 AND s.hundredths IS NOT NULL
