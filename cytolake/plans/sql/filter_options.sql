SELECT 'project_name' AS facet, project_name AS value, NULL::BIGINT AS position FROM projects
UNION SELECT 'condition', condition, NULL FROM subjects
UNION SELECT 'treatment', treatment, NULL FROM subjects
UNION SELECT 'response', coalesce(response, 'N/A'), NULL FROM subjects
UNION SELECT 'sex', sex, NULL FROM subjects
UNION SELECT 'sample_type', sample_type, NULL FROM samples
UNION SELECT 'time_from_treatment_start', time_from_treatment_start::TEXT,
             dense_rank() OVER (ORDER BY time_from_treatment_start NULLS FIRST)
      FROM samples
