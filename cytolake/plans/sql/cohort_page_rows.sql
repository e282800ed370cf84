SELECT cohort_id, row_number() OVER (PARTITION BY cohort_id ORDER BY sample_id, population) AS position,
       sample_id AS "sample", total_count, population, count, hundredths / 100 AS percentage
FROM matched_cells
QUALIFY ceil("position" / 100) = page
