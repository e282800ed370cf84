SELECT project_name, condition, treatment, count(*) AS subject_count,
       count(*) FILTER (sex = 'M') AS males, count(*) FILTER (sex = 'F') AS females,
       count(*) FILTER (response = 'yes') AS responders, count(*) FILTER (response = 'no') AS non_responders,
       responders / nullif(responders + non_responders, 0) AS response_rate, median(age::DOUBLE) AS median_age
FROM subjects JOIN projects USING (project_id)
GROUP BY project_name, condition, treatment
