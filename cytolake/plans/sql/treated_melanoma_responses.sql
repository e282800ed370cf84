SELECT response, project_name, count(DISTINCT subject_id) AS subject_count FROM treated_melanoma GROUP BY ALL
UNION ALL
SELECT response, 'All Studies', count(DISTINCT subject_id) FROM treated_melanoma
WHERE response IS NOT NULL
GROUP BY response
