WITH mentions (entity, entity_id, name, src_row) AS (
    SELECT 'project', project_id, project_name, src_row FROM loadable_lines
    UNION ALL SELECT 'subject', subject_id, subject_name, src_row FROM loadable_lines
    UNION ALL SELECT 'sample', sample_id, sample_name, src_row FROM loadable_lines
    UNION ALL SELECT 'project', project_id, project_name, NULL FROM projects
    UNION ALL SELECT 'subject', subject_id, subject_name, NULL FROM subjects
    UNION ALL SELECT 'sample', sample_id, sample_name, NULL FROM samples
)
SELECT entity, entity_id, count(DISTINCT name) AS spellings, kept_name,
       count(src_row) FILTER (name <> kept_name) AS other_rows
FROM (
    SELECT *, first_value(name) OVER (PARTITION BY entity, entity_id ORDER BY src_row NULLS FIRST) AS kept_name
    FROM mentions
)
GROUP BY entity, entity_id, kept_name
HAVING spellings > 1
