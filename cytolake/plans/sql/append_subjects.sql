SELECT * FROM loaded_subjects
