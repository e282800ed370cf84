SELECT 'projects' AS table_name, project_id AS row_id, nullif(project_name, '') AS row_name FROM projects
UNION ALL BY NAME
SELECT 'subjects' AS table_name, subject_id AS row_id, nullif(subject_name, '') AS row_name, project_id AS parent_id,
       nullif(condition, '') AS condition, age, nullif(sex, '') AS sex, nullif(treatment, '') AS treatment,
       nullif(response, '') AS response
FROM subjects
UNION ALL BY NAME
SELECT 'samples' AS table_name, sample_id AS row_id, nullif(sample_name, '') AS row_name, subject_id AS parent_id,
       nullif(sample_type, '') AS sample_type, time_from_treatment_start,
       b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
FROM samples
