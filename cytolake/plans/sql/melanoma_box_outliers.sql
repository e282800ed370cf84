SELECT sample_id AS "sample", population, project_name, response, hundredths / 100 AS percentage,
       if(hundredths < low, 'low', 'high') AS side
FROM melanoma_percentages JOIN melanoma_boxes USING (project_name, population, response)
WHERE hundredths < low OR hundredths > high
