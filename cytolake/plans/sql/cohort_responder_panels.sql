SELECT *
FROM (
    SELECT cohort_id, 1 + dense_rank() OVER (PARTITION BY cohort_id ORDER BY project_name) AS panel,
           project_name, response, count(DISTINCT subject_id) AS subject_count
    FROM matches
    GROUP BY cohort_id, project_name, response
    UNION ALL
    SELECT cohort_id, 1, 'All Studies', response, count(DISTINCT subject_id) FROM matches GROUP BY cohort_id, response
)
WHERE response IN ('yes', 'no')
