SELECT cohort_id, page, response, sample_cells.* FROM matches JOIN sample_cells USING (sample_id)
