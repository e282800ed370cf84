SELECT time_from_treatment_start, row_number() OVER (ORDER BY time_from_treatment_start NULLS FIRST) AS position
FROM samples
GROUP BY time_from_treatment_start
