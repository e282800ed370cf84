SELECT count(*) AS row_count, greatest(1, ceil(count(*) / 100))::BIGINT AS total_pages, 1::BIGINT AS first_row,
       least(100, count(*)) AS last_row
FROM default_table
