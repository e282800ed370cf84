SELECT subjects.*, project_name FROM subjects JOIN projects USING (project_id)
