SELECT response, 'All Studies' AS project_name, sum(subject_count)::BIGINT AS subject_count
FROM melanoma_counts
WHERE response IS NOT NULL
GROUP BY response
