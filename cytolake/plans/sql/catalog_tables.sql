SELECT 'projects' AS table_name, count(*) AS row_count, min(project_id) AS min_id, max(project_id) AS max_id
FROM projects
UNION ALL
SELECT 'subjects', count(*), min(subject_id), max(subject_id) FROM subjects
UNION ALL
SELECT 'samples', count(*), min(sample_id), max(sample_id) FROM samples
