WITH ranked AS (
    SELECT population, response, hundredths,
           1 + 4 * (rank() OVER (PARTITION BY population ORDER BY hundredths) - 1)
               // count(*) OVER (PARTITION BY population) AS quartile
    FROM baseline_cells
    WHERE condition = 'melanoma' AND treatment = 'miraclib' AND response IN ('yes', 'no')
)
SELECT population, quartile, count(*) AS subject_count, count(*) FILTER (response = 'yes') AS responders,
       responders / subject_count AS response_rate, min(hundredths) / 100 AS min_pct, max(hundredths) / 100 AS max_pct
FROM ranked
GROUP BY population, quartile
