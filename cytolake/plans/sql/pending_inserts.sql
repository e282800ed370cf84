SELECT 'projects' AS table_name, project_id AS row_id, project_name AS row_name, src_row
FROM first_project_lines ANTI JOIN projects USING (project_id)
UNION ALL
SELECT 'subjects', subject_id, subject_name, src_row FROM first_subject_lines ANTI JOIN subjects USING (subject_id)
UNION ALL
SELECT 'samples', sample_id, sample_name, src_row FROM first_sample_lines ANTI JOIN samples USING (sample_id)
