SELECT sample_id, subject_id, min(sample_id) OVER same AS first_sample_id, count(*) OVER same AS group_size,
       count(DISTINCT subject_id) OVER same AS subject_count
FROM totalled_samples
WHERE total_count <> 0
WINDOW same AS (PARTITION BY b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte)
QUALIFY group_size > 1
