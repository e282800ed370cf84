WITH RECURSIVE claims AS (
    SELECT sample_id, subject_id FROM samples UNION SELECT sample_id, subject_id FROM loadable_lines
), links AS (
    SELECT sample_id, a.subject_id, b.subject_id AS other_id
    FROM claims a JOIN claims b USING (sample_id)
    WHERE a.subject_id <> b.subject_id
), reached (subject_id, start_id) AS (
    SELECT subject_id, subject_id FROM links
    UNION
    SELECT other_id, start_id FROM reached JOIN links USING (subject_id) WHERE start_id < other_id
), members AS (
    SELECT subject_id, min(start_id) AS group_id FROM reached GROUP BY subject_id
)
SELECT subject_id, group_id, group_size, disputed_samples
FROM members JOIN (
    SELECT group_id, count(DISTINCT subject_id) AS group_size, count(DISTINCT sample_id) AS disputed_samples
    FROM members JOIN links USING (subject_id)
    GROUP BY group_id
) USING (group_id)
