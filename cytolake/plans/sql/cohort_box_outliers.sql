SELECT sample_id AS "sample", population, cohort_id, time_from_treatment_start, response,
       hundredths / 100 AS percentage, if(hundredths < low, 'low', 'high') AS side
FROM matched_cells
JOIN (SELECT * EXCLUDE (v) FROM cohort_boxes) USING (cohort_id, population, time_from_treatment_start, response)
WHERE hundredths < low OR hundredths > high
