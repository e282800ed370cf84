SELECT coalesce(response, 'N/A') AS response_label, count(*) AS subject_count FROM subjects GROUP BY ALL
