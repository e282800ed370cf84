WITH measured AS (
    SELECT *, hundredths::DECIMAL(30, 0) AS whole
    FROM sample_cells JOIN subjects USING (subject_id)
    WHERE hundredths IS NOT NULL
), donated AS (
    SELECT * FROM measured
    WHERE condition = 'healthy'
    QUALIFY sample_id = min(sample_id) OVER (PARTITION BY subject_id, sample_type)
), ranges AS (
    SELECT sample_type, population,
           [v[floor(r)::INT] + (r - floor(r)) * (v[ceil(r)::INT] - v[floor(r)::INT])
            FOR r IN [least(greatest(len(v) * p + 0.5, 1), len(v)) FOR p IN [0.025, 0.975]]] AS q
    FROM (SELECT sample_type, population, list(whole ORDER BY whole) AS v FROM donated GROUP BY ALL)
)
SELECT sample_id, population, sample_type, hundredths / 100 AS percentage,
       q[1] / 100 AS range_low, q[2] / 100 AS range_high, if(whole < q[1], 'low', 'high') AS side
FROM measured JOIN ranges USING (sample_type, population)
WHERE condition IS DISTINCT FROM 'healthy' AND whole NOT BETWEEN q[1] AND q[2]
