SELECT min(src_row) AS first_src_row, subject_name AS subject, project_name AS project,
       condition, age, sex, treatment, response, count(*) AS row_count
FROM loadable_lines
GROUP BY ALL
