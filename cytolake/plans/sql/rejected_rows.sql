WITH cells AS (
    SELECT src_row, raw.delivery_id,
           unnest(['project', 'subject', 'sample', 'age', 'time_from_treatment_start']) AS column_name,
           unnest([raw.project, raw.subject, raw."sample", raw.age, raw.time_from_treatment_start]) AS raw_value,
           unnest(
               [CASE WHEN project_name IS NULL THEN 'missing' WHEN project_id IS NULL THEN 'malformed' END,
                CASE WHEN subject_name IS NULL THEN 'missing' WHEN subject_id IS NULL THEN 'malformed' END,
                CASE WHEN sample_name IS NULL THEN 'missing' WHEN sample_id IS NULL THEN 'malformed' END]
               || [if(x <> floor(x) OR x < -pow(2, 63) OR x >= pow(2, 63), 'not_whole', NULL)
                   FOR x IN [typed.age, typed.time_from_treatment_start]]
           ) AS reason
    FROM cell_counts raw JOIN typed_lines typed USING (src_row)
)
SELECT src_row, column_name, reason, raw_value, delivery_id FROM cells WHERE reason IS NOT NULL
