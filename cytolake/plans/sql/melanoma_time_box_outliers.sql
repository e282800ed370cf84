SELECT sample_id AS "sample", population, project_name, time_from_treatment_start, response,
       hundredths / 100 AS percentage, if(hundredths < low, 'low', 'high') AS side
FROM melanoma_percentages
JOIN (SELECT * EXCLUDE (v) FROM melanoma_time_boxes)
    USING (project_name, population, time_from_treatment_start, response)
WHERE hundredths < low OR hundredths > high
