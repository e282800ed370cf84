WITH assessments AS (
    SELECT subject_id, min(src_row) AS late_row, arg_min(response, src_row) AS late_response
    FROM loadable_lines
    WHERE response IS NOT NULL
    GROUP BY ALL
)
SELECT subject_id, project_id, treatment, coalesce(s.response, late_response) AS response, added,
       if(s.response IS NULL, late_row, NULL) AS filled_from
FROM loaded_subjects s LEFT JOIN assessments USING (subject_id)
