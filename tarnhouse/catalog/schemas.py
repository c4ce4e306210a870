"""Catalog operations as joins and aggregations, for lakes with too many files and tables to process sequentially.

`footers_df` has one row per data file: `object_key` and `footer_columns`, an array of (`col_name`, `spark_type`)
structs that is null for unreadable files. `catalog_df` has one row per registered column: `dataset`, `col_no`,
`col_name` and `spark_type`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions import keys
from tarnhouse.functions.sql_types import to_portable_type, sql_identifier, sql_string
from tarnhouse.operators.reshape import with_pushdown_barrier

# Each chain is ordered from narrowest to widest, so widening to a later type is lossless.
TYPE_WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


def _distinct_schemas(footers_df: DataFrame) -> DataFrame:
    """Return each dataset's distinct schemas. Partial aggregation collapses the per-file rows before the shuffle."""
    key = F.col("object_key")
    return (
        footers_df.where(key.contains("/") & F.col("footer_columns").isNotNull())
        .groupBy(keys.top_name(key).alias("dataset"), "footer_columns")
        .agg(F.min(key).alias("source_key"), F.count("*").alias("n_files"))
    )


def infer_dataset_schemas(footers_df: DataFrame) -> DataFrame:
    """Return each dataset's first non-empty `footer_columns`, its `source_key` and the `n_files` sharing that schema."""
    first_schema = F.min_by(
        F.struct("footer_columns", "source_key", "n_files"), "source_key"
    ).alias("first")
    schemas_df = _distinct_schemas(footers_df).where("size(footer_columns) > 0")
    return schemas_df.groupBy("dataset").agg(first_schema).select("dataset", "first.*")


def with_partition_columns(schemas_df: DataFrame) -> DataFrame:
    """Parse Hive-style partition columns from `source_key` into `partition_by` and put them last in the schema.

    They are typed as strings because their values come from untyped folder names rather than the data files.
    """
    partition_names = F.array_distinct(
        F.regexp_extract_all("source_key", F.lit("/([^/=]++)=[^/]*+(?=/)"), 1)
    )
    columns_expr = """
        filter(footer_columns, column -> array_contains(partition_by, column.col_name) IS NOT TRUE)
        || transform(partition_by, name -> struct(name AS col_name, 'string' AS spark_type))
    """
    return schemas_df.withColumn("partition_by", partition_names).withColumn(
        "footer_columns", F.expr(columns_expr)
    )


def explode_schema_columns(schemas_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Explode schemas into one catalog row per column, also selecting the SQL expressions in `extra_exprs`."""
    exploded_df = schemas_df.select(
        "*", F.posexplode("footer_columns").alias("position", "column")
    )
    return exploded_df.selectExpr(
        "dataset",
        "position + 1 AS col_no",
        "column.col_name",
        "column.spark_type",
        *extra_exprs,
    )


def describe_tables(footers_df: DataFrame) -> DataFrame:
    """Return one row per dataset column, with the schema's source file and the number of files sharing that schema."""
    return explode_schema_columns(
        infer_dataset_schemas(footers_df), "source_key", "n_files AS n_files_agreeing"
    )


def map_column_types(footers_df: DataFrame) -> DataFrame:
    """Return each `spark_type` in use with its column count and portable `sql_type`, if any."""
    return (
        footers_df.select(F.explode("footer_columns.spark_type").alias("spark_type"))
        .dropna()
        .groupBy("spark_type")
        .agg(F.count("*").alias("n_columns"))
        .withColumn("sql_type", to_portable_type(F.col("spark_type")))
    )


def dataset_location(zone: str) -> Column:
    return F.concat(F.lit(zone.rstrip("/") + "/"), "dataset", F.lit("/"))


def external_table_name(namespace: str) -> Column:
    return F.concat(F.lit(f"{namespace}."), sql_identifier(F.col("dataset")))


def with_ddl(schemas_df: DataFrame, namespace: str, location: Column) -> DataFrame:
    """Add the `ddl` that creates an external table in a SQL server's `namespace` for the dataset at `location`.

    If any column lacks a name or a portable type, `ddl` is null and `bad_column` names the first such column.
    """

    def build_column_definition(column: Column) -> Column:
        return F.concat(
            sql_identifier(column["col_name"]),
            F.lit(" "),
            to_portable_type(column["spark_type"]),
        )

    definitions_df = with_pushdown_barrier(
        schemas_df, "_declared", F.transform("footer_columns", build_column_definition)
    )
    unsupported_columns = F.expr(
        "filter(footer_columns, (column, index) -> _declared[index] IS NULL)"
    )
    partition_clause = F.lit("")
    if "partition_by" in schemas_df.columns:
        partition_names = F.array_join(F.transform("partition_by", sql_string), ", ")
        partition_clause = F.when(
            partition_names != "",
            F.format_string(", partitioned_by = ARRAY[%s]", partition_names),
        ).otherwise("")
    statement = F.format_string(
        "CREATE TABLE IF NOT EXISTS %s (%s) WITH (external_location = %s, format = 'PARQUET'%s)",
        external_table_name(namespace),
        F.array_join("_declared", ", "),
        sql_string(location),
        partition_clause,
    )
    new_columns = {
        "ddl": F.when(F.size(unsupported_columns) == 0, statement),
        "bad_column": F.get(unsupported_columns, 0)["col_name"],
    }
    return definitions_df.withColumns(new_columns).drop("_declared")


def with_new_tables(
    catalog_df: DataFrame, footers_df: DataFrame, zone: str
) -> DataFrame:
    """Return the catalog with unregistered datasets appended and flagged `is_new`. Registered tables are unchanged."""
    unregistered_df = infer_dataset_schemas(footers_df).join(
        catalog_df.select("dataset").distinct(), "dataset", "left_anti"
    )
    registered_df = catalog_df.selectExpr(
        "dataset", "col_no", "col_name", "spark_type", "false AS is_new"
    )
    return registered_df.union(explode_schema_columns(unregistered_df, "true")).select(
        "dataset",
        "col_no",
        "col_name",
        "spark_type",
        dataset_location(zone).alias("location"),
        "is_new",
    )


def detect_schema_drift(catalog_df: DataFrame, footers_df: DataFrame) -> DataFrame:
    """Compare registered schemas with file schemas and return the added, dropped, retyped or moved columns."""
    file_columns_df = explode_schema_columns(
        infer_dataset_schemas(footers_df)
    ).withColumn("file", F.struct("col_no", "spark_type"))
    catalog_columns_df = catalog_df.withColumn(
        "registered", F.struct("col_no", "spark_type")
    )
    # Each window partition has one row per table column, regardless of the number of files.
    dataset_window = Window.partitionBy("dataset")
    is_on_both_sides = (F.count("file").over(dataset_window) > 0) & (
        F.count("registered").over(dataset_window) > 0
    )
    change_expr = """
        CASE WHEN registered IS NULL THEN 'added'
             WHEN file IS NULL THEN 'dropped'
             WHEN registered.spark_type IS DISTINCT FROM file.spark_type THEN 'retyped'
             ELSE 'moved' END AS change
    """
    return (
        file_columns_df.unionByName(catalog_columns_df, allowMissingColumns=True)
        .groupBy("dataset", "col_name")
        .agg(F.min("file").alias("file"), F.min("registered").alias("registered"))
        .withColumn("is_on_both_sides", is_on_both_sides)
        .where(
            "is_on_both_sides AND col_name IS NOT NULL AND file IS DISTINCT FROM registered"
        )
        .selectExpr(
            "dataset",
            "col_name",
            change_expr,
            "registered.spark_type AS catalog_type",
            "file.spark_type AS file_type",
            "registered.col_no AS catalog_no",
            "file.col_no AS file_no",
        )
    )


def merge_file_schemas(footers_df: DataFrame) -> DataFrame:
    """Return each dataset column's widened common type, if any, and the number of files with and without the column."""
    schemas_df = _distinct_schemas(footers_df).drop("source_key")
    valid_columns_expr = "filter(footer_columns, column -> column.col_name IS NOT NULL AND column.spark_type IS NOT NULL)"
    # If a file has duplicate column names, keep every type but count the file only for the first occurrence.
    explode_expr = """
        inline(transform(columns, (column, index) -> struct(
            column.col_name,
            column.spark_type,
            IF(column.col_name <=> get(columns, index - 1).col_name, 0, n_files) AS n
        )))
    """
    column_stats_df = (
        with_pushdown_barrier(
            schemas_df, "columns", F.expr(f"sort_array({valid_columns_expr})")
        )
        .selectExpr("dataset", explode_expr)
        .groupBy("dataset", "col_name", "spark_type")
        .agg(F.sum("n").alias("n"))
        .groupBy("dataset", "col_name")
        .agg(
            F.sum("n").alias("n_files"),
            F.count("*").cast("int").alias("n_types"),
            _merged_type().alias("merged_type"),
        )
    )
    file_counts_df = schemas_df.groupBy("dataset").agg(
        F.sum("n_files").alias("n_readable")
    )
    return column_stats_df.join(file_counts_df, "dataset").selectExpr(
        "dataset",
        "col_name",
        "n_files",
        "n_readable - n_files AS n_files_without",
        "n_types",
        "merged_type",
    )


def _merged_type() -> Column:
    spark_type = F.col("spark_type")
    merged_type = F.when(F.count("*") == 1, F.min(spark_type))
    for chain in TYPE_WIDENING_CHAINS:
        type_rank = F.array_position(F.lit(list(chain)), spark_type)
        merged_type = merged_type.when(
            F.min(type_rank) > 0, F.max_by(spark_type, type_rank)
        )
    return merged_type
