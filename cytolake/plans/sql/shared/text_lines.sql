-- The input with missing markers as null.
WITH markers AS (
    SELECT ['', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan',
            '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS missing
)
SELECT src_row, delivery_id, received_at, measured_at,
       if(list_contains(missing, project), NULL, project) AS project,
       if(list_contains(missing, subject), NULL, subject) AS subject,
       if(list_contains(missing, condition), NULL, condition) AS condition,
       if(list_contains(missing, age), NULL, age) AS age,
       if(list_contains(missing, sex), NULL, sex) AS sex,
       if(list_contains(missing, treatment), NULL, treatment) AS treatment,
       if(list_contains(missing, response), NULL, response) AS response,
       if(list_contains(missing, "sample"), NULL, "sample") AS "sample",
       if(list_contains(missing, sample_type), NULL, sample_type) AS sample_type,
       if(list_contains(missing, time_from_treatment_start), NULL, time_from_treatment_start)
           AS time_from_treatment_start,
       if(list_contains(missing, b_cell), NULL, b_cell) AS b_cell,
       if(list_contains(missing, cd8_t_cell), NULL, cd8_t_cell) AS cd8_t_cell,
       if(list_contains(missing, cd4_t_cell), NULL, cd4_t_cell) AS cd4_t_cell,
       if(list_contains(missing, nk_cell), NULL, nk_cell) AS nk_cell,
       if(list_contains(missing, monocyte), NULL, monocyte) AS monocyte
FROM cell_counts, markers
