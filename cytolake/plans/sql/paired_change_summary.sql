WITH changes AS (
    SELECT treatment, response, v.time_from_treatment_start, population, v.hundredths - b.hundredths AS change
    FROM visit_cells v JOIN baseline_cells b USING (subject_id, population)
    WHERE condition = 'melanoma' AND response IN ('yes', 'no') AND v.time_from_treatment_start > 0
)
SELECT treatment, response, time_from_treatment_start, population, count(*) AS n,
       count(*) FILTER (change > 0) AS risers, avg(change) / 100 AS mean_change,
       stddev_samp(change) / 100 AS std_change,
       if(min(change) < max(change), avg(change) * sqrt(count(*)) / stddev_samp(change), NULL) AS t_stat
FROM changes
GROUP BY treatment, response, time_from_treatment_start, population
