SELECT subject_id, project_id, subject_name, condition, age, sex, treatment, response, src_row
FROM first_subject_lines
