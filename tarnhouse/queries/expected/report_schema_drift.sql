WITH schemas AS (
    SELECT string_split(object_key, '/')[1] AS dataset, arg_min(footer_columns, object_key) AS footer_columns
    FROM gold_footers
    WHERE contains(object_key, '/') AND len(footer_columns) > 0
    GROUP BY dataset
),
in_files AS (
    SELECT dataset, col_name, min(col_no)::INTEGER AS file_no, arg_min_null(spark_type, col_no) AS file_type
    FROM (
        SELECT dataset, generate_subscripts(footer_columns, 1) AS col_no, unnest(footer_columns, recursive := true)
        FROM schemas
    )
    WHERE col_name IS NOT NULL AND dataset IN (SELECT dataset FROM catalog_columns)
    GROUP BY ALL
),
in_catalog AS (
    SELECT dataset, col_name, min(col_no) AS catalog_no, arg_min(spark_type, col_no) AS catalog_type
    FROM catalog_columns
    WHERE dataset IN (SELECT dataset FROM schemas)
    GROUP BY ALL
)
SELECT
    dataset,
    col_name,
    CASE
        WHEN catalog_no IS NULL THEN 'added'
        WHEN file_no IS NULL THEN 'dropped'
        WHEN catalog_type IS DISTINCT FROM file_type THEN 'retyped'
        WHEN catalog_no <> file_no THEN 'moved'
    END AS change,
    catalog_type,
    file_type,
    catalog_no,
    file_no
FROM in_files FULL JOIN in_catalog USING (dataset, col_name)
WHERE change IS NOT NULL
