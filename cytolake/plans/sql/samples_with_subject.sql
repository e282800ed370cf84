SELECT samples.* FROM samples JOIN subjects USING (subject_id)
