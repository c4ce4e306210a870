WITH files AS (
    SELECT *, string_split(object_key, '/')[1] AS dataset, count(*) OVER (PARTITION BY dataset) AS n_readable
    FROM gold_footers
    WHERE contains(object_key, '/') AND footer_columns IS NOT NULL
),
merged AS (
    SELECT dataset, col_name, n_readable, count(DISTINCT object_key) AS n_files, list(DISTINCT spark_type) AS found
    FROM (SELECT dataset, object_key, n_readable, unnest(footer_columns, recursive := true) FROM files)
    WHERE col_name IS NOT NULL AND spark_type IS NOT NULL
    GROUP BY ALL
)
SELECT
    dataset,
    col_name,
    n_files,
    n_readable - n_files AS n_files_without,
    len(found)::INTEGER AS n_types,
    CASE
        WHEN len(found) = 1 THEN found[1]
        WHEN list_has_all(['tinyint', 'smallint', 'int', 'bigint'], found)
            THEN [name FOR name IN ['bigint', 'int', 'smallint'] IF list_contains(found, name)][1]
        WHEN list_sort(found) = ['double', 'float'] THEN 'double'
    END AS merged_type
FROM merged
