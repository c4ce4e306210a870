WITH schemas AS (
    SELECT
        string_split(object_key, '/')[1] AS dataset,
        footer_columns,
        object_key AS source_key,
        count(*) OVER (PARTITION BY dataset, footer_columns) AS n_files_agreeing
    FROM gold_footers
    WHERE contains(object_key, '/') AND len(footer_columns) > 0
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY object_key) = 1
)
SELECT
    dataset,
    generate_subscripts(footer_columns, 1)::INTEGER AS col_no,
    unnest(footer_columns, recursive := true),
    source_key,
    n_files_agreeing
FROM schemas
