WITH zones AS (SELECT unnest(['bronze', 'silver', 'gold']) AS zone_name UNION SELECT zone_name FROM lake_objects)
SELECT
    zone_name,
    count(object_key) AS n_objects,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes = 0) AS n_empty,
    count(DISTINCT string_split(object_key, '/')[1]) AS n_top_names,
    max(modified_at) AS last_modified
FROM zones LEFT JOIN lake_objects USING (zone_name)
GROUP BY ALL
