WITH operation AS (
    SELECT journal_id, created_at, status, unnest(operations) AS op FROM journals
),
target AS (
    SELECT journal_id, created_at, status, unnest(op.target_paths) AS path FROM operation
),
promised AS (
    SELECT path,
           count(DISTINCT journal_id) AS journals,
           max(created_at) AS last_at,
           bool_or(status = 'committed') AS committed,
           bool_or(status = 'pending') AS pending
    FROM target
    WHERE regexp_matches(path, '^[0-9]{4}/')
    GROUP BY path
),
judged AS (
    SELECT p.path,
           CASE WHEN f.path IS NULL AND committed THEN 'lost'
                WHEN f.path IS NULL AND pending THEN 'replay'
                WHEN f.path IS NULL THEN 'abandoned'
                WHEN f.size_bytes = 0 THEN 'empty'
                WHEN NOT committed THEN 'unconfirmed' END AS finding,
           journals, last_at
    FROM promised p LEFT JOIN archive_files f ON f.path = p.path
)
SELECT path, finding, journals, last_at FROM judged WHERE finding IS NOT NULL
