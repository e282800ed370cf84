WITH outcomes AS (
    SELECT delivery_id,
           CASE WHEN NOT loadable THEN 'rejected'
                WHEN sample_id IN (SELECT sample_id FROM samples) THEN 'already_stored'
                WHEN src_row IN (SELECT src_row FROM first_sample_lines) THEN 'inserted'
                ELSE 'repeated' END AS outcome
    FROM typed_lines
)
SELECT delivery_id, count(*) AS row_count,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'already_stored') AS already_stored,
       count(*) FILTER (outcome = 'repeated') AS repeated,
       count(*) FILTER (outcome = 'inserted') AS inserted
FROM outcomes
GROUP BY delivery_id
