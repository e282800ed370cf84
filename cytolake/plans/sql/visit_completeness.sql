WITH draws AS (
    SELECT project_name, subject_id, count(sample_id) AS in_all,
           count(*) FILTER (time_from_treatment_start = 0) AS at_0,
           count(*) FILTER (time_from_treatment_start = 7) AS at_7,
           count(*) FILTER (time_from_treatment_start = 14) AS at_14
    FROM subjects JOIN projects USING (project_id)
    LEFT JOIN (SELECT * FROM totalled_samples WHERE total_count <> 0) USING (subject_id)
    GROUP BY project_name, subject_id
)
SELECT project_name, at_0 > 0 AS has_0, at_7 > 0 AS has_7, at_14 > 0 AS has_14, count(*) AS subject_count,
       count(*) FILTER (greatest(at_0, at_7, at_14) > 1) AS with_repeats,
       count(*) FILTER (in_all > at_0 + at_7 + at_14) AS with_unplanned
FROM draws
GROUP BY ALL
