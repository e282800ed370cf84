WITH moves AS (
    SELECT project_name, population, response, late.middle - early.middle AS delta
    FROM melanoma_medians early JOIN melanoma_medians late USING (project_name, population, response)
    WHERE early.time_from_treatment_start = 0 AND late.time_from_treatment_start = 14
)
SELECT project_name, population, y.delta / 100 AS responder_delta, n.delta / 100 AS non_responder_delta,
       (y.delta - n.delta) / 100 AS gap, rank() OVER (ORDER BY abs(y.delta - n.delta) DESC) AS gap_rank
FROM moves y JOIN moves n USING (project_name, population)
WHERE y.response = 'yes' AND n.response = 'no'
