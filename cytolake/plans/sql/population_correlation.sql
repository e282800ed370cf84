WITH ranked AS (
    SELECT subject_id, condition, population, hundredths,
           rank() OVER (PARTITION BY condition, population ORDER BY hundredths)
               + (count(*) OVER (PARTITION BY condition, population, hundredths) - 1) / 2 AS mean_rank
    FROM baseline_cells
)
SELECT * EXCLUDE (varies) REPLACE (if(varies, pearson, NULL) AS pearson, if(varies, spearman, NULL) AS spearman)
FROM (
    SELECT a.condition, a.population AS population_a, b.population AS population_b, count(*) AS n,
           corr(a.hundredths, b.hundredths) AS pearson, corr(a.mean_rank, b.mean_rank) AS spearman,
           count(DISTINCT a.hundredths) > 1 AND count(DISTINCT b.hundredths) > 1 AS varies
    FROM ranked a JOIN ranked b ON a.subject_id = b.subject_id AND a.population < b.population
    GROUP BY a.condition, a.population, b.population
)
