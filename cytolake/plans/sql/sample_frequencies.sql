SELECT * FROM frequency_table
