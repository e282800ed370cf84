-- The lines that a load accepts.
SELECT * EXCLUDE (loadable)
         REPLACE (age::BIGINT AS age, time_from_treatment_start::BIGINT AS time_from_treatment_start)
FROM typed_lines
WHERE loadable
