WITH schemas AS (
    SELECT string_split(object_key, '/')[1] AS dataset, arg_min(footer_columns, object_key) AS footer_columns
    FROM gold_footers
    WHERE contains(object_key, '/') AND len(footer_columns) > 0
    GROUP BY dataset
),
afterwards AS (
    SELECT dataset, col_no, col_name, spark_type, false AS is_new FROM catalog_columns
    UNION ALL
    SELECT dataset, generate_subscripts(footer_columns, 1)::INTEGER, unnest(footer_columns, recursive := true), true
    FROM schemas
    WHERE dataset NOT IN (SELECT dataset FROM catalog_columns)
)
SELECT dataset, col_no, col_name, spark_type, 's3a://gold/' || dataset || '/' AS location, is_new FROM afterwards
