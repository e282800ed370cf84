SELECT * FROM visit_cells JOIN subjects USING (subject_id) WHERE time_from_treatment_start = 0
