SELECT cohort_id, response, project_name, count(DISTINCT subject_id) AS subject_count FROM matches GROUP BY ALL
