SELECT project_id, project_name, src_row FROM first_project_lines
