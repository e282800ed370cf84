SELECT project_id, project_name, count(DISTINCT subject_id) AS subject_count,
       count(DISTINCT sample_id) AS sample_count, coalesce(sum(count), 0) AS cell_sum
FROM loaded_projects LEFT JOIN loaded_subjects USING (project_id) LEFT JOIN loaded_cells USING (subject_id)
GROUP BY project_id, project_name
