SELECT *
FROM treated_melanoma
WHERE response = 'yes' AND sex = 'M' AND time_from_treatment_start = 0
