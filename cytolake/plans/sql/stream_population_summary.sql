SELECT project_id, population, count(*) AS sample_count, avg(count) AS avg_count, avg(hundredths) / 100 AS mean_pct,
       stddev_samp(hundredths) / 100 AS std_pct, min(hundredths) / 100 AS min_pct, max(hundredths) / 100 AS max_pct
FROM first_sample_cells
GROUP BY project_id, population
