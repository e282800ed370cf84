-- Per box, the sorted hundredths and their quartiles at rank n * p + 0.5.
SELECT *,
       [v[floor(r)::INT] + (r - floor(r)) * (v[ceil(r)::INT] - v[floor(r)::INT])
        FOR r IN [least(greatest(n * p + 0.5, 1), n) FOR p IN [0.25, 0.5, 0.75]]] AS q,
       q[1] - 1.5 * (q[3] - q[1]) AS low,
       q[3] + 1.5 * (q[3] - q[1]) AS high
FROM (
    SELECT cohort_id, population, time_from_treatment_start, response,
           count(*) AS n, list(hundredths ORDER BY hundredths) AS v
    FROM matched_cells
    WHERE time_from_treatment_start IS NOT NULL AND response IS NOT NULL AND hundredths IS NOT NULL
    GROUP BY ALL
)
