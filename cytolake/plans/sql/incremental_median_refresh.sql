WITH afterwards AS (
    SELECT project_name, population, response, time_from_treatment_start,
           count(*) AS n_after, median(hundredths) / 100 AS median_after
    FROM loaded_cells JOIN loaded_subjects USING (subject_id) JOIN loaded_projects USING (project_id)
    WHERE condition = 'melanoma' AND response IS NOT NULL AND time_from_treatment_start IS NOT NULL
      AND hundredths IS NOT NULL
    GROUP BY ALL
)
SELECT project_name, population, response, time_from_treatment_start,
       coalesce(n, 0) AS n_before, middle / 100 AS median_before, n_after, median_after
FROM afterwards LEFT JOIN melanoma_medians USING (project_name, population, response, time_from_treatment_start)
