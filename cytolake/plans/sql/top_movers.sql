WITH moves AS (
    SELECT project_name, population, subject_id,
           min(time_from_treatment_start) AS first_time, max(time_from_treatment_start) AS last_time,
           arg_max(hundredths, time_from_treatment_start) - arg_min(hundredths, time_from_treatment_start) AS delta
    FROM visit_cells JOIN subjects USING (subject_id) JOIN projects USING (project_id)
    GROUP BY project_name, population, subject_id
    HAVING count(*) > 1
)
SELECT project_name, population,
       row_number() OVER (PARTITION BY project_name, population ORDER BY abs(delta) DESC, subject_id) AS position,
       subject_id, first_time, last_time, delta / 100 AS change
FROM moves
QUALIFY "position" <= 10
