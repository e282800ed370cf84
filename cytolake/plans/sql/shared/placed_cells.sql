SELECT * FROM sample_cells JOIN subjects USING (subject_id) JOIN projects USING (project_id)
