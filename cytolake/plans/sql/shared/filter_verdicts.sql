-- For each saved cohort and sample, whether each of the eight filters accepts it.
SELECT c.cohort_id, c.page, s.*,
       [coalesce(verdict, false) FOR verdict IN [
           len(c.project_names) = 0 OR list_contains(c.project_names, s.project_name),
           c.condition IN ('All', s.condition),
           c.treatment IN ('All', s.treatment),
           CASE c.response WHEN 'All' THEN true WHEN 'N/A' THEN s.response IS NULL ELSE c.response = s.response END,
           c.sample_type IN ('All', s.sample_type),
           c.time_point IS NULL OR c.time_point = s.time_from_treatment_start,
           s.age BETWEEN c.min_age AND c.max_age,
           c.sex IN ('All', s.sex)
       ]] AS verdicts
FROM placed_samples s, cohorts c
