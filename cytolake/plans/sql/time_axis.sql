SELECT time_from_treatment_start,
       row_number() OVER (ORDER BY time_from_treatment_start NOT IN (0, 10, 20), time_from_treatment_start)
           AS time_position
FROM samples
WHERE time_from_treatment_start IS NOT NULL
GROUP BY time_from_treatment_start
