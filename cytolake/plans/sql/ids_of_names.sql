SELECT src_row, project_name, project_id, subject_name, subject_id, sample_name, sample_id FROM typed_lines
