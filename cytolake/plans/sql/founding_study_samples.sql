SELECT * FROM placed_samples WHERE project_name IN ('prj1', 'prj2', 'prj3')
