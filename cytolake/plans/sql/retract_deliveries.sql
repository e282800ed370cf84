WITH mentions AS (
    SELECT 'projects' AS table_name, project_id AS row_id, project_name AS row_name, NULL::BIGINT AS parent_id,
           src_row, delivery_id
    FROM loadable_lines ANTI JOIN projects USING (project_id)
    UNION ALL
    SELECT 'subjects', subject_id, subject_name, project_id, src_row, delivery_id
    FROM loadable_lines ANTI JOIN subjects USING (subject_id)
    UNION ALL
    SELECT 'samples', sample_id, sample_name, subject_id, src_row, delivery_id
    FROM loadable_lines ANTI JOIN samples USING (sample_id)
), bad AS (
    SELECT delivery_id FROM cell_counts WHERE project = 'project'
), added AS (
    SELECT DISTINCT ON (table_name, row_id) * FROM mentions ORDER BY src_row
), successor AS (
    SELECT DISTINCT ON (table_name, row_id) * FROM mentions ANTI JOIN bad USING (delivery_id) ORDER BY src_row
)
SELECT table_name, row_id, added.delivery_id, added.src_row AS old_src_row,
       if(successor.src_row IS NULL, 'removed', 'replaced') AS action, successor.src_row AS new_src_row,
       successor.row_name, successor.parent_id
FROM added LEFT JOIN successor USING (table_name, row_id)
WHERE added.delivery_id IN (SELECT delivery_id FROM bad)
