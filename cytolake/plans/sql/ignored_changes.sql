WITH compared AS (
    SELECT 'subject' AS entity, subject_id AS entity_id, src_row,
           unnest(['project_id', 'condition', 'age', 'sex', 'treatment', 'response']) AS column_name,
           unnest([l.project_id::TEXT, l.condition, l.age::TEXT, l.sex, l.treatment, l.response]) AS sent,
           unnest([k.project_id::TEXT, k.condition, k.age::TEXT, k.sex, k.treatment, k.response]) AS kept
    FROM loadable_lines l JOIN loaded_subjects k USING (subject_id)
    UNION ALL
    SELECT 'sample', sample_id, src_row,
           unnest(['subject_id', 'sample_type', 'time_from_treatment_start',
                   'b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte']),
           unnest([l.subject_id::TEXT, l.sample_type, l.time_from_treatment_start::TEXT]
                  || [if(x = 0, '0', x::TEXT) FOR x IN [l.b_cell, l.cd8_t_cell, l.cd4_t_cell, l.nk_cell, l.monocyte]]),
           unnest([k.subject_id::TEXT, k.sample_type, k.time_from_treatment_start::TEXT]
                  || [if(x = 0, '0', x::TEXT) FOR x IN [k.b_cell, k.cd8_t_cell, k.cd4_t_cell, k.nk_cell, k.monocyte]])
    FROM loadable_lines l JOIN loaded_samples k USING (sample_id)
)
SELECT entity, entity_id, column_name, count(*) AS differing_rows, min(src_row) AS first_src_row,
       max(src_row) AS last_src_row, kept IS NULL AS kept_is_null
FROM compared
WHERE sent IS DISTINCT FROM kept
GROUP BY ALL
