SELECT project_id, response, count(*) AS subject_count
FROM first_subject_lines
WHERE condition = 'melanoma'
GROUP BY project_id, response
UNION ALL
SELECT NULL, response, count(*)
FROM first_subject_lines
WHERE condition = 'melanoma' AND response IS NOT NULL
GROUP BY response
