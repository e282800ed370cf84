SELECT DISTINCT cohort_id, subject_id, project_name, age, sex, response FROM matches
