SELECT subject_id, project_name, condition, treatment, coalesce(response, 'N/A') AS response_label,
       count(sample_id) AS sample_count, count(DISTINCT time_from_treatment_start) AS time_count,
       min(time_from_treatment_start) AS first_time, max(time_from_treatment_start) AS last_time
FROM subjects JOIN projects USING (project_id) LEFT JOIN samples USING (subject_id)
GROUP BY ALL
