WITH objects AS (
    SELECT *, object_key LIKE '%/%.parquet' AND NOT regexp_matches(object_key, '(^|/)[._]') AS is_data
    FROM lake_objects
    WHERE zone_name = 'gold'
)
SELECT
    string_split(object_key, '/')[1] AS table_name,
    CASE WHEN bool_or(is_data) THEN 'dataset' WHEN bool_or(contains(object_key, '/')) THEN 'empty' ELSE 'stray' END
        AS kind,
    count(*) AS n_objects,
    count(*) FILTER (is_data) AS n_data_files,
    coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes
FROM objects
GROUP BY table_name
