WITH sightings AS (
    SELECT sample_id, subject_id, sample_type, time_from_treatment_start,
           b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte, src_row, received_at AS valid_from
    FROM loadable_lines
    UNION ALL BY NAME
    SELECT * EXCLUDE (sample_name) FROM samples
), compared AS (
    SELECT *, row(subject_id, sample_type, time_from_treatment_start,
                  b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte) AS content
    FROM sightings
), changes AS (
    SELECT * FROM compared
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY sample_id ORDER BY src_row NULLS FIRST)
)
SELECT sample_id, row_number() OVER own AS version_no, * EXCLUDE (sample_id, content),
       lead(valid_from) OVER own AS valid_to, lead(sample_id) OVER own IS NULL AS is_current
FROM changes
WINDOW own AS (PARTITION BY sample_id ORDER BY src_row NULLS FIRST)
