WITH objects AS (
    SELECT *, string_split(object_key, '/')[1] AS dataset
    FROM lake_objects
    WHERE modified_at IS NOT NULL
        AND contains(object_key, '/')
        AND NOT ends_with(object_key, '/')
        AND NOT regexp_matches(object_key, '(^|/)[._]')
),
dated AS (
    SELECT
        *,
        max(modified_at) FILTER (zone_name = 'gold' AND ends_with(object_key, '.parquet'))
            OVER (PARTITION BY dataset) AS gold_at
    FROM objects
)
SELECT
    dataset,
    max(modified_at) AS bronze_at,
    gold_at,
    count(*) FILTER (gold_at IS NULL OR modified_at > gold_at) AS n_pending,
    coalesce(sum(size_bytes) FILTER (gold_at IS NULL OR modified_at > gold_at), 0)::BIGINT AS pending_bytes,
    CASE WHEN gold_at IS NULL THEN 'never_promoted' WHEN n_pending > 0 THEN 'stale' ELSE 'current' END AS freshness
FROM dated
WHERE zone_name = 'bronze'
GROUP BY dataset, gold_at
