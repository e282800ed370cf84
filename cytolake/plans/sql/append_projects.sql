SELECT * FROM loaded_projects
