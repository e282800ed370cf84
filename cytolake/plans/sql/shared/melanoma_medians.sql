SELECT project_name, population, response, time_from_treatment_start, count(*) AS n, median(hundredths) AS middle
FROM melanoma_percentages
WHERE time_from_treatment_start IS NOT NULL
GROUP BY ALL
