SELECT DISTINCT subject_id, project_id, subject_name, condition, age, sex, treatment, response, project_name
FROM treated_melanoma
