-- The default cohort's frequency table, with each row's place in the sort order.
SELECT row_number() OVER (ORDER BY sample_id, population) AS position,
       sample_id AS "sample", total_count, population, count, hundredths / 100 AS percentage
FROM placed_cells
WHERE age BETWEEN 50 AND 79
