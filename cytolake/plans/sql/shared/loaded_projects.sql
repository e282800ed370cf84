-- The table after a load.
SELECT project_id, project_name, false AS added FROM projects
UNION ALL
SELECT project_id, project_name, true FROM first_project_lines ANTI JOIN projects USING (project_id)
