SELECT
    regexp_replace(object_key, '[^/]*$', '') AS folder,
    count(*) AS n_files,
    count(*) FILTER (size_bytes < 32 * 1024 * 1024) AS n_small,
    (sum(size_bytes) FILTER (size_bytes < 32 * 1024 * 1024))::BIGINT AS small_bytes,
    n_files - n_small + greatest(ceil(small_bytes / (128 * 1024 * 1024)), 1)::BIGINT AS files_after
FROM lake_objects
WHERE zone_name = 'gold' AND object_key LIKE '%/%.parquet' AND NOT regexp_matches(object_key, '(^|/)[._]')
GROUP BY folder
HAVING n_small > 1
