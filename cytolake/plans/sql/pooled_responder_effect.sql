WITH arms AS (
    SELECT project_name, population, response, count(*) AS n, avg(share) AS mean, var_samp(share) AS variance
    FROM baseline_cells JOIN projects USING (project_id)
    WHERE condition = 'melanoma'
    GROUP BY project_name, population, response
    HAVING count(DISTINCT share) > 1
), studies AS (
    SELECT project_name, population, y.n AS n_yes, o.n AS n_no, y.mean - o.mean AS effect,
           sqrt(y.variance / y.n + o.variance / o.n) AS std_error
    FROM arms y JOIN arms o USING (project_name, population)
    WHERE y.response = 'yes' AND o.response = 'no'
)
SELECT * FROM studies
UNION ALL
SELECT 'All Studies', population, sum(n_yes)::BIGINT, sum(n_no)::BIGINT,
       sum(effect / pow(std_error, 2)) / sum(1 / pow(std_error, 2)), 1 / sqrt(sum(1 / pow(std_error, 2)))
FROM studies
GROUP BY population
