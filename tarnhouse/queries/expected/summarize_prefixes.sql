WITH levels AS (
    SELECT *, unnest(range(1, len(segments))) AS level
    FROM (SELECT *, string_split(object_key, '/') AS segments FROM lake_objects)
)
SELECT
    zone_name,
    array_to_string(segments[:level], '/') || '/' AS prefix,
    count(*) AS n_objects,
    sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes > 0 AND size_bytes < 1048576) AS n_small,
    coalesce(sum(size_bytes) FILTER (list_contains(segments, '_temporary')), 0)::BIGINT AS leftover_bytes,
    max(modified_at) AS last_modified
FROM levels
GROUP BY ALL
