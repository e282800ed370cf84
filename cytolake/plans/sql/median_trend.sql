SELECT project_name, population, response, time_from_treatment_start, n, middle / 100 AS median_pct,
       (middle - lag(middle) OVER series) / 100 AS step_delta,
       (middle - first_value(middle) OVER series) / 100 AS total_delta
FROM melanoma_medians
WINDOW series AS (PARTITION BY project_name, population, response ORDER BY time_from_treatment_start)
