-- The table after a load.
SELECT subject_id, project_id, subject_name, condition, age, sex, treatment, response, false AS added
FROM subjects
UNION ALL
SELECT subject_id, project_id, subject_name, condition, age, sex, treatment, response, true
FROM first_subject_lines ANTI JOIN subjects USING (subject_id)
