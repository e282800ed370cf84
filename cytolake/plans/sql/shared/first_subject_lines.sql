SELECT * FROM loadable_lines QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY src_row) = 1
