"""Line splitting, text statistics and CSV parsing for files stored as rows with a binary `content` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions import numbers
from tarnhouse.functions.text import (
    decode_utf8,
    empty_as_null,
    is_full_match,
    quote_name,
)
from tarnhouse.operators.reshape import with_pushdown_barrier

LARGE_FILE_BYTES = 256 << 10
LINES_PER_BLOCK = 2_000

# Candidate types for CSV schema inference, in order of precedence.
CSV_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp", "string")

# Patterns for the header (with an optional BOM and leading empty lines) and for one comma-prefixed field.
_HEADER_PATTERN = r"\A\uFEFF?+((?:\r?\n)*+)([^\n]*?)(?=\r?\n|\r?\z)"
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def describe_text(files_df: DataFrame) -> DataFrame:
    """Replace `content` with `size_bytes`, `is_utf8` and, for valid UTF-8, `n_chars`, `n_lines` and `first_line`."""
    content, text = F.col("content"), F.col("text")
    decoded_df = with_pushdown_barrier(
        files_df,
        "text",
        F.when(F.is_valid_utf8(content.cast("string")), decode_utf8(content)),
    )
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    has_unterminated_line = (text != "") & ~text.endswith("\n")
    return decoded_df.withColumns(
        {
            "size_bytes": F.octet_length(content).cast("bigint"),
            "is_utf8": text.isNotNull(),
            "n_chars": F.length(text).cast("bigint"),
            "n_lines": n_newlines + has_unterminated_line.cast("bigint"),
            "first_line": F.regexp_replace(
                F.substring_index(text, "\n", 1), r"\r\z", ""
            ),
        }
    ).drop("content", "text")


def split_into_line_blocks(files_df: DataFrame) -> DataFrame:
    """Split large files into blocks of whole lines for parallel processing, adding `block_no` and `lines_before`.

    `block_no` is 0-based. Block 0 always contains the header and any empty lines before it.
    """
    text = F.col("content").cast("string")
    is_large = F.octet_length("content") > LARGE_FILE_BYTES
    block_pattern = (
        rf"(?:\A\uFEFF?+(?:\r?\n)*+)?+(?:[^\n]*+\n|[^\n]++){{0,{LINES_PER_BLOCK}}}+"
    )
    blocks = F.regexp_extract_all(text, F.lit(block_pattern), 0).cast("array<binary>")
    metadata_columns = [name for name in files_df.columns if name != "content"]
    n_leading_empty_lines = F.regexp_count(
        F.regexp_extract(text, _HEADER_PATTERN, 1), F.lit("\n")
    )
    blocks_df = (
        with_pushdown_barrier(
            files_df.where(is_large), "n_leading", n_leading_empty_lines
        )
        .select(
            *metadata_columns,
            "n_leading",
            F.posexplode(blocks).alias("block_no", "content"),
        )
        .withColumn(
            "lines_before",
            F.expr(f"IF(block_no = 0, 0, n_leading + block_no * {LINES_PER_BLOCK})"),
        )
    )
    small_files_df = files_df.where(~is_large).withColumns(
        {"block_no": F.lit(0), "lines_before": F.lit(0)}
    )
    return small_files_df.unionByName(
        blocks_df.drop("n_leading").repartition(*metadata_columns, "block_no")
    )


def explode_block_lines(blocks_df: DataFrame) -> DataFrame:
    """Explode `content` into one row per non-empty `line` after the header, with a 1-based `line_no` per block."""
    text = F.make_valid_utf8(F.col("content").cast("string"))
    body = F.when(
        F.col("block_no") == 0, F.regexp_replace(text, _HEADER_PATTERN, "$1")
    ).otherwise(text)
    # Splitting on a single literal character is several times faster than splitting on a regex.
    lines = F.split(
        F.replace(F.concat(body, F.lit("\n")), F.lit("\r\n"), F.lit("\n")), "\n"
    )
    numbered_df = blocks_df.select("*", F.posexplode(lines).alias("line_no", "line"))
    return (
        numbered_df.drop("content")
        .where("line <> ''")
        .withColumn("line_no", F.col("line_no") + 1)
    )


def explode_file_lines(files_df: DataFrame) -> DataFrame:
    """Apply `explode_block_lines` to whole files, with `line_no` relative to the start of each file."""
    lines_df = explode_block_lines(split_into_line_blocks(files_df))
    return lines_df.withColumn(
        "line_no", F.col("lines_before") + F.col("line_no")
    ).drop("block_no", "lines_before")


def with_csv_fields(lines_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse each `line` into string columns. Missing or empty fields become null, and extra fields are dropped.

    Only lines containing quotes use the CSV parser, which is much more expensive than splitting on commas.
    """
    line = F.col("line")
    schema = ", ".join(f"{quote_name(name)} string" for name in field_names)
    split_df = lines_df.withColumn(
        "_plain", F.when(~line.contains('"'), F.split(line, ","))
    )
    unquoted_fields = F.struct(
        *(
            empty_as_null(F.get("_plain", index)).alias(name)
            for index, name in enumerate(field_names)
        )
    )
    fields = F.when(F.col("_plain").isNotNull(), unquoted_fields).otherwise(
        F.from_csv(line, schema, {"escape": '"'})
    )
    return with_pushdown_barrier(split_df, "_fields", fields).select(
        *lines_df.columns, "_fields.*"
    )


def extract_header_line(content: Column) -> Column:
    """Return the first non-empty line without any byte order mark, or an empty string if there is no such line."""
    return F.regexp_extract(content.cast("string"), _HEADER_PATTERN, 2)


def split_raw_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def infer_common_type(field: Column) -> Column:
    """Aggregate per-value type bitmasks to find the first of `CSV_TYPES` compatible with all non-null values."""
    common_mask = F.bit_and(F.when(field.isNotNull(), _compatible_type_mask(field)))
    return F.coalesce(
        *(
            F.when(common_mask.bitwiseAND(_type_mask(name)) > 0, name)
            for name in CSV_TYPES
        ),
        F.lit("string"),
    )


def infer_csv_schemas(files_df: DataFrame) -> DataFrame:
    """Return `col_no`, `col_name`, `n_values` and `inferred_type` for each `file_path` and header field.

    Spark's built-in inference returns one schema per read. This infers one per file for all files in a single job.
    """
    files_df = files_df.where(F.is_valid_utf8(F.col("content").cast("string"))).select(
        "file_path", "content"
    )
    headers_df = with_pushdown_barrier(
        files_df, "line", extract_header_line(F.col("content"))
    ).where("line <> ''")
    column_stats_df = (
        _explode_fields(explode_file_lines(files_df))
        .where("field <> ''")
        .groupBy("file_path", "position")
        .agg(
            F.count("*").alias("n_values"),
            infer_common_type(F.col("field")).alias("inferred_type"),
        )
    )
    columns_df = _explode_fields(headers_df).join(
        column_stats_df, ["file_path", "position"], "left"
    )
    return columns_df.selectExpr(
        "file_path",
        "position + 1 AS col_no",
        "field AS col_name",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(inferred_type, 'string') AS inferred_type",
    )


def _explode_fields(lines_df: DataFrame) -> DataFrame:
    fields_df = lines_df.select(
        "file_path",
        F.posexplode(split_raw_fields(F.col("line"))).alias("position", "field"),
    )
    return fields_df.withColumn("field", unquote_field(F.col("field")))


def _type_mask(*type_names: str) -> int:
    return sum(1 << CSV_TYPES.index(name) for name in type_names)


def _compatible_type_mask(field: Column) -> Column:
    date_pattern = r"\d{4}-\d\d-\d\d"
    is_timestamp = (
        is_full_match(field, rf"{date_pattern} \d\d:\d\d:\d\d")
        & field.try_cast("timestamp_ntz").isNotNull()
    )
    is_boolean = (F.octet_length(field) <= 5) & F.lower(field).isin("true", "false")
    # Numbers, dates and timestamps sort before "A", so values starting with a letter skip all regex checks.
    return (
        F.when(
            field >= "A",
            F.when(is_boolean, _type_mask("boolean")).otherwise(_type_mask("string")),
        )
        .when(
            numbers.parse_integer(field, "int").isNotNull(),
            _type_mask("int", "bigint", "double"),
        )
        .when(
            numbers.parse_integer(field, "bigint").isNotNull(),
            _type_mask("bigint", "double"),
        )
        .when(is_full_match(field, numbers.DECIMAL), _type_mask("double"))
        .when(
            is_full_match(field, date_pattern) & field.try_cast("date").isNotNull(),
            _type_mask("date"),
        )
        .when(is_timestamp, _type_mask("timestamp"))
        .otherwise(_type_mask("string"))
    )
