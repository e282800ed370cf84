SELECT *
FROM treated_melanoma
WHERE project_name IN ('prj1', 'prj2', 'prj3') AND response = 'no' AND time_from_treatment_start = 0 AND sex = 'F'
