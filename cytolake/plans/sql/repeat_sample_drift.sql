SELECT sample_id, population, subject_id, sample_type, hundredths / 100 AS percentage,
       avg(hundredths) OVER recent / 100 AS mean_before, stddev_samp(hundredths) OVER recent / 100 AS std_before,
       abs(hundredths - avg(hundredths) OVER recent) > 3 * stddev_samp(hundredths) OVER recent AS flagged
FROM first_sample_cells
WHERE measured_at IS NOT NULL AND sample_type IS NOT NULL AND hundredths IS NOT NULL
WINDOW recent AS (
    PARTITION BY subject_id, sample_type, population ORDER BY measured_at, sample_id
    ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 20
