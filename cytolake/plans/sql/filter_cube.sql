SELECT condition, treatment, response, sample_type, time_from_treatment_start, sex,
       count(*) AS sample_count, count(DISTINCT subject_id) AS subject_count, avg(b_cell) AS avg_b_cell
FROM (SELECT * REPLACE (coalesce(response, 'N/A') AS response) FROM placed_samples WHERE age BETWEEN 50 AND 79)
GROUP BY CUBE (condition, treatment, response, sample_type, time_from_treatment_start, sex)
HAVING count(*) > 0
   AND (condition IS NOT NULL OR grouping(condition) = 1)
   AND (treatment IS NOT NULL OR grouping(treatment) = 1)
   AND (sample_type IS NOT NULL OR grouping(sample_type) = 1)
   AND (time_from_treatment_start IS NOT NULL OR grouping(time_from_treatment_start) = 1)
   AND (sex IS NOT NULL OR grouping(sex) = 1)
