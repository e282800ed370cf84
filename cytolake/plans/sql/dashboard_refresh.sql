WITH sizes AS (
    SELECT cohort_id, cohorts.page, count(sample_id) AS sample_count, count(DISTINCT subject_id) AS subject_count,
           5 * sample_count AS row_count, greatest(1, ceil(row_count / 100))::BIGINT AS total_pages
    FROM cohorts LEFT JOIN matches USING (cohort_id)
    GROUP BY cohort_id, cohorts.page
)
SELECT * EXCLUDE (page),
       if(page BETWEEN 1 AND total_pages, (page - 1) * 100 + 1, NULL) AS first_row,
       if(page BETWEEN 1 AND total_pages, least(page * 100, row_count), NULL) AS last_row
FROM sizes
