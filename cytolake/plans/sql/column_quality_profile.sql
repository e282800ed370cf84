WITH cells AS (
    SELECT project_id,
           unnest(['project', 'subject', 'sample', 'age', 'time_from_treatment_start',
                   'b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte',
                   'condition', 'sex', 'treatment', 'response', 'sample_type']) AS column_name,
           unnest([x.project, x.subject, x."sample", x.age, x.time_from_treatment_start,
                   x.b_cell, x.cd8_t_cell, x.cd4_t_cell, x.nk_cell, x.monocyte,
                   x.condition, x.sex, x.treatment, x.response, x.sample_type]) AS cell,
           unnest([project_id, subject_id, sample_id, t.age, t.time_from_treatment_start,
                   t.b_cell, t.cd8_t_cell, t.cd4_t_cell, t.nk_cell, t.monocyte, 0, 0, 0, 0, 0]) AS parsed
    FROM text_lines x JOIN typed_lines t USING (src_row)
)
SELECT project_id, column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
       count(cell) FILTER (parsed IS NULL) AS invalid_count, count(DISTINCT cell) AS distinct_values
FROM cells
GROUP BY project_id, column_name
