WITH members AS (
    SELECT cohort_id, list_distinct(list(subject_id)) AS ids
    FROM cohorts LEFT JOIN matches USING (cohort_id)
    GROUP BY cohort_id
)
SELECT a.cohort_id AS cohort_a, b.cohort_id AS cohort_b, len(a.ids) AS subjects_a, len(b.ids) AS subjects_b,
       subjects_a + subjects_b - len(list_distinct(a.ids || b.ids)) AS shared_subjects,
       shared_subjects / nullif(subjects_a + subjects_b - shared_subjects, 0) AS jaccard
FROM members a JOIN members b ON a.cohort_id < b.cohort_id
