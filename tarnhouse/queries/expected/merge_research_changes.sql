WITH candidates AS (
    SELECT NULL AS change_id, false AS is_deleted, * FROM research
    UNION ALL BY NAME
    SELECT * FROM research_changes
),
winners AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY research_id ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST
    ) = 1
)
SELECT * EXCLUDE (change_id, is_deleted) FROM winners WHERE NOT is_deleted
