SELECT cohort_id, population, time_from_treatment_start, response,
       dense_rank() OVER (
           PARTITION BY cohort_id ORDER BY time_from_treatment_start NOT IN (0, 10, 20), time_from_treatment_start
       ) AS time_position,
       n, v[1] / 100 AS min_pct, q[1] / 100 AS q1, q[2] / 100 AS median, q[3] / 100 AS q3, v[n] / 100 AS max_pct,
       least(list_min([x FOR x IN v IF x >= low]), q[1]) / 100 AS lower_whisker,
       greatest(list_max([x FOR x IN v IF x <= high]), q[3]) / 100 AS upper_whisker,
       len([x FOR x IN v IF x < low OR x > high]) AS n_outliers
FROM cohort_boxes
