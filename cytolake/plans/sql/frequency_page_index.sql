SELECT ceil("position" / 100)::BIGINT AS page, min("position") AS first_row, max("position") AS last_row,
       min("sample") AS first_sample, max("sample") AS last_sample
FROM default_table
GROUP BY page
UNION ALL
SELECT 1, 1, 0, NULL, NULL WHERE NOT EXISTS (SELECT * FROM default_table)
