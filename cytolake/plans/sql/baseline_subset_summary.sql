SELECT population, round_even(avg(count) * 100, 0) / 100 AS avg_count,
       round_even(avg(hundredths), 0) / 100 AS mean_pct, round_even(stddev_samp(hundredths), 0) / 100 AS std_pct,
       min(hundredths) / 100 AS min_pct, max(hundredths) / 100 AS max_pct
FROM sample_cells SEMI JOIN baseline_subset USING (sample_id)
GROUP BY population
