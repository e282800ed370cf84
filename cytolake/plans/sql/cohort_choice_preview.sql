WITH offered AS (
    SELECT 'project_name' AS facet, project_name AS value FROM projects
    UNION SELECT 'condition', condition FROM subjects
    UNION SELECT 'treatment', treatment FROM subjects
    UNION SELECT 'response', coalesce(response, 'N/A') FROM subjects
    UNION SELECT 'sex', sex FROM subjects
    UNION SELECT 'sample_type', sample_type FROM samples
    UNION SELECT 'time_from_treatment_start', time_from_treatment_start::TEXT FROM samples
    UNION SELECT unnest(['project_name', 'condition', 'treatment', 'response', 'sex', 'sample_type',
                         'time_from_treatment_start']), 'All'
), selections AS (
    SELECT cohort_id, facet, value, min_age, max_age,
           if(facet = 'project_name', if(value = 'All', [], [value]), project_names) AS names,
           if(facet = 'condition', value, condition) AS want_condition,
           if(facet = 'treatment', value, treatment) AS want_treatment,
           if(facet = 'response', value, response) AS want_response,
           if(facet = 'sex', value, sex) AS want_sex,
           if(facet = 'sample_type', value, sample_type) AS want_type,
           if(facet = 'time_from_treatment_start', value, coalesce(time_point::TEXT, 'All')) AS want_time
    FROM cohorts, offered
    WHERE value IS NOT NULL
), described AS (
    SELECT * FROM samples JOIN subjects USING (subject_id) JOIN projects USING (project_id)
), found AS (
    SELECT cohort_id, facet, value, count(*) AS n_samples, count(DISTINCT subject_id) AS n_subjects
    FROM selections JOIN described
      ON age BETWEEN min_age AND max_age
     AND (len(names) = 0 OR list_contains(names, project_name))
     AND want_condition IN ('All', condition) AND want_treatment IN ('All', treatment) AND want_sex IN ('All', sex)
     AND (want_response = 'All' OR nullif(want_response, 'N/A') IS NOT DISTINCT FROM response)
     AND want_type IN ('All', sample_type) AND want_time IN ('All', time_from_treatment_start::TEXT)
    GROUP BY ALL
)
SELECT cohort_id, facet, value, coalesce(n_samples, 0) AS sample_count, coalesce(n_subjects, 0) AS subject_count,
       5 * sample_count AS row_count, greatest((row_count + 99) // 100, 1) AS total_pages,
       1::BIGINT AS first_row, least(100, row_count) AS last_row
FROM selections LEFT JOIN found USING (cohort_id, facet, value)
