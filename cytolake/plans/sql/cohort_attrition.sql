WITH steps (step, filter_name) AS (
    VALUES (0::BIGINT, 'start'), (1, 'project'), (2, 'condition'), (3, 'treatment'), (4, 'response'),
           (5, 'sample_type'), (6, 'time'), (7, 'age'), (8, 'sex')
), survivors AS (
    SELECT cohort_id, unnest(range(coalesce(list_position(verdicts, false), 9))) AS step, sample_id, subject_id
    FROM filter_verdicts
)
SELECT cohort_id, step, filter_name, count(sample_id) AS sample_count, count(DISTINCT subject_id) AS subject_count
FROM (SELECT * FROM cohorts, steps) LEFT JOIN survivors USING (cohort_id, step)
GROUP BY ALL
