SELECT count(*) AS sample_count, count(DISTINCT subject_id) AS subject_count,
       round_even(avg(b_cell) * 100, 0) / 100 AS avg_b_cell
FROM baseline_subset
