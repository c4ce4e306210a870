"""Union CSV files with different headers into one table with an inferred schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.text import empty_as_null
from tarnhouse.operators.reshape import (
    MAX_COLUMNS,
    with_pushdown_barrier,
    expand_map_to_columns,
)
from tarnhouse.operators.text_files import (
    infer_common_type,
    extract_header_line,
    explode_block_lines,
    unquote_field,
    split_raw_fields,
)

# Column that identifies each record's source file.
SOURCE_KEY_COLUMN = "_source_key"

# Each non-empty header name with the position of its first occurrence.
_HEADER_COLUMNS_SQL = """
    filter(transform(names, (name, position) -> struct(name AS name, position AS position)),
        column -> column.name <> '' AND array_position(names, column.name) = column.position + 1)
"""


def union_csv_by_name(blocks: DataFrame, max_columns: int = MAX_COLUMNS) -> DataFrame:
    """Parse CSV files given as line blocks (`object_key`, `block_no`, `content`) into one row per record.

    Each lower-cased header name becomes a column with the first type that fits its values across all files. Missing
    and empty fields become null, and extra fields are dropped. Columns beyond the `max_columns` most populated are
    stored in a map column.
    """
    names = F.transform(
        split_raw_fields(F.col("header")), lambda name: F.lower(unquote_field(name))
    )
    headers = with_pushdown_barrier(
        blocks.where("block_no = 0"), "header", extract_header_line(F.col("content"))
    )
    headers = with_pushdown_barrier(headers, "names", names).select(
        "object_key", F.expr(_HEADER_COLUMNS_SQL).alias("columns")
    )
    lines = explode_block_lines(blocks.join(headers, "object_key"))
    values = F.transform(
        "columns",
        lambda column: empty_as_null(
            unquote_field(F.get("fields", column["position"]))
        ),
    )
    records = with_pushdown_barrier(lines, "fields", split_raw_fields(F.col("line")))
    records = records.select(
        "object_key", F.map_from_arrays("columns.name", values)
    ).toDF(SOURCE_KEY_COLUMN, "record")

    column_stats = (
        records.select(F.explode("record").alias("name", "field"))
        .groupBy("name")
        .agg(
            infer_common_type(F.col("field")).alias("type"),
            F.count("field").alias("n_values"),
        )
        .orderBy(F.desc("n_values"), "name")
        .take(max_columns + 1)
    )
    types = {
        column.name: column.type.replace("timestamp", "timestamp_ntz")
        for column in column_stats
    }
    return expand_map_to_columns(records, "record", types, max_columns)
