SELECT response, project_name, count(*) AS subject_count
FROM subjects JOIN projects USING (project_id)
WHERE condition = 'melanoma'
GROUP BY ALL
