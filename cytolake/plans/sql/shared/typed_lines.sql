-- The input with ids and numbers read, and whether each line can be loaded.
WITH parsed AS (
    SELECT *,
           [TRY_CAST(regexp_extract(rest, '^[ \t]*([+-]?[0-9]+)[ \t]*$', 1) AS BIGINT)
            FOR rest IN [replace(project, 'prj', ''), replace(subject, 'sbj', ''), replace("sample", 'sample', '')]
           ] AS ids,
           [if(isfinite(number), number, NULL) FOR number IN [
               TRY_CAST(regexp_extract(cell, '^[ \t]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$', 1)
                        AS DOUBLE)
               FOR cell IN [age, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte]
           ]] AS numbers
    FROM text_lines
)
SELECT src_row, delivery_id, received_at, measured_at,
       project AS project_name, ids[1] AS project_id,
       subject AS subject_name, ids[2] AS subject_id,
       "sample" AS sample_name, ids[3] AS sample_id,
       condition, numbers[1] AS age, sex, treatment, response, sample_type, numbers[2] AS time_from_treatment_start,
       numbers[3] AS b_cell, numbers[4] AS cd8_t_cell, numbers[5] AS cd4_t_cell, numbers[6] AS nk_cell,
       numbers[7] AS monocyte,
       list_count(ids) = 3
           AND len([x FOR x IN numbers[1:2] IF x <> floor(x) OR x < -pow(2, 63) OR x >= pow(2, 63)]) = 0 AS loadable
FROM parsed
