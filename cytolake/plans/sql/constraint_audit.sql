WITH scopes (scope) AS (
    VALUES ('stored'), ('staged')
), p AS (
    SELECT scope, project_id, project_name FROM projects, scopes
    UNION ALL
    SELECT 'staged', project_id, project_name FROM typed_lines
), su AS (
    SELECT scope, subject_id, project_id, subject_name FROM subjects, scopes
    UNION ALL
    SELECT 'staged', subject_id, project_id, subject_name FROM typed_lines
), sa AS (
    SELECT scope, sample_id, subject_id, sample_name FROM samples, scopes
    UNION ALL
    SELECT 'staged', sample_id, subject_id, sample_name FROM typed_lines
)
SELECT s.scope, rules.*
FROM scopes s, LATERAL (
    SELECT 'projects', 'project_id', 'primary_key', count(project_id) - count(DISTINCT project_id)
    FROM p WHERE p.scope = s.scope
    UNION ALL SELECT 'subjects', 'subject_id', 'primary_key', count(subject_id) - count(DISTINCT subject_id)
    FROM su WHERE su.scope = s.scope
    UNION ALL SELECT 'samples', 'sample_id', 'primary_key', count(sample_id) - count(DISTINCT sample_id)
    FROM sa WHERE sa.scope = s.scope
    UNION ALL SELECT 'projects', 'project_name', 'not_null', count(*)
    FROM p WHERE p.scope = s.scope AND project_name IS NULL
    UNION ALL SELECT 'subjects', 'project_id', 'not_null', count(*)
    FROM su WHERE su.scope = s.scope AND project_id IS NULL
    UNION ALL SELECT 'subjects', 'subject_name', 'not_null', count(*)
    FROM su WHERE su.scope = s.scope AND subject_name IS NULL
    UNION ALL SELECT 'samples', 'subject_id', 'not_null', count(*)
    FROM sa WHERE sa.scope = s.scope AND subject_id IS NULL
    UNION ALL SELECT 'samples', 'sample_name', 'not_null', count(*)
    FROM sa WHERE sa.scope = s.scope AND sample_name IS NULL
    UNION ALL SELECT 'subjects', 'project_id', 'foreign_key', count(project_id)
    FROM su ANTI JOIN p USING (scope, project_id) WHERE su.scope = s.scope
    UNION ALL SELECT 'samples', 'subject_id', 'foreign_key', count(subject_id)
    FROM sa ANTI JOIN su USING (scope, subject_id) WHERE sa.scope = s.scope
) rules (table_name, column_name, rule, violations)
