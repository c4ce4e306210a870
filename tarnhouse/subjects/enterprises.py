"""Transformations for annual enterprise figures, delivered as CSV files with one figure for one firm per line.

Each file is a row of `file_path`, `modified_at` and `content`. A redelivered file has the same base name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions import keys, numbers
from tarnhouse.functions.text import is_full_match
from tarnhouse.operators.groups import get_latest_per_key
from tarnhouse.operators.text_files import explode_file_lines, with_csv_fields

# CSV fields in file order, and the sentinel values that mark a withheld figure.
FIELDS = ("Year", "Firm_id", "Industry_code", "Area", "Variable", "Units", "Value")
WITHHELD = ("C", "S")

VERSION_COLUMNS = ("modified_at", "file_path")


def is_enterprise_file(path: Column) -> Column:
    return keys.base_name(path).like("annual-enterprise-%.csv")


def get_latest_files(files_df: DataFrame) -> DataFrame:
    """Return the latest version of each enterprise file, with its base name as `source_file`."""
    path = F.col("file_path")
    versions_df = files_df.where(is_enterprise_file(path)).withColumn(
        "source_file", keys.base_name(path)
    )
    return get_latest_per_key(versions_df, ["source_file"], VERSION_COLUMNS)


def parse_records(files_df: DataFrame) -> DataFrame:
    """Parse CSV files into records with string fields, keeping each record's source file and line."""
    return with_csv_fields(explode_file_lines(files_df), FIELDS)


def parse_latest_records(files_df: DataFrame) -> DataFrame:
    """Parse the records from the latest version of each file."""
    return parse_records(get_latest_files(files_df))


def cast_records(records_df: DataFrame) -> DataFrame:
    """Cast `Year` and `Firm_id` to integers and `Value` to a 32-bit float. Invalid values become null."""
    return records_df.withColumns(
        {
            "Year": numbers.parse_integer(F.col("Year"), "int"),
            "Firm_id": numbers.parse_integer(F.col("Firm_id")),
            "Value": numbers.parse_decimal(F.col("Value"), "float"),
        }
    )


def audit_value_casts(records_df: DataFrame) -> DataFrame:
    """Count the raw values that the float cast preserves, rounds or sets to null, by variable and reason."""
    value = F.col("Value")
    outcome = (
        F.when(value.isNull() | (value == ""), "missing")
        .when(value.isin(*WITHHELD), "withheld")
        .when(
            is_full_match(value, numbers.INTEGER),
            F.when(numbers.is_exact_float32(value), "number").otherwise("rounded"),
        )
        .when(is_full_match(value, numbers.DECIMAL), "number")
        .when(is_full_match(value, numbers.GROUPED_NUMBER_PATTERN), "grouped")
        .otherwise("other")
    )
    return (
        records_df.withColumn("Value", F.trim(value))
        .groupBy(F.col("Variable").alias("variable"), outcome.alias("outcome"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("source_file").alias("n_files"),
        )
    )


def compute_yearly_growth(typed_df: DataFrame) -> DataFrame:
    """Sum each variable by industry and year, with a year-over-year ratio where the prior year's total is positive."""
    totals_df = (
        typed_df.selectExpr(
            "Industry_code AS industry_code",
            "Variable AS variable",
            "Year AS year",
            "Value",
        )
        .dropna(subset=["industry_code", "variable", "year"])
        .groupBy("industry_code", "variable", "year")
        .agg(*value_aggregates())
    )
    year_window = Window.partitionBy("industry_code", "variable").orderBy("year")
    is_consecutive = F.lag("year").over(year_window) == F.col("year").cast("bigint") - 1
    previous_total = F.lag("total").over(year_window)
    return totals_df.withColumn(
        "ratio",
        F.when(is_consecutive & (previous_total > 0), F.col("total") / previous_total),
    )


def value_aggregates() -> list[Column]:
    """Return aggregate expressions for typed records: row count, non-null value count and total."""
    return [
        F.count("*").alias("n_records"),
        F.count("Value").alias("n_valued"),
        F.sum("Value").alias("total"),
    ]


def clean_records(records_df: DataFrame) -> DataFrame:
    """Trim fields and parse exact amounts. `is_usable` flags records with a non-null year, firm and variable."""
    trimmed_df = records_df.withColumns(
        {name: F.expr(f"nullif(trim({name}), '')") for name in FIELDS}
    )
    return trimmed_df.select(
        numbers.parse_integer(F.col("Year"), "int").alias("year"),
        numbers.parse_integer(F.col("Firm_id")).alias("firm_id"),
        *(
            F.col(name).alias(name.lower())
            for name in ("Industry_code", "Area", "Variable", "Units")
        ),
        numbers.parse_amount(F.col("Value")).alias("amount"),
        F.coalesce(F.col("Value").isin(*WITHHELD), F.lit(False)).alias("withheld"),
        *("source_file", "modified_at", "file_path", "line_no", "line"),
    ).withColumn(
        "is_usable",
        F.expr("year IS NOT NULL AND firm_id IS NOT NULL AND variable IS NOT NULL"),
    )


def get_latest_figures(cleaned_df: DataFrame) -> DataFrame:
    """Deduplicate by year, firm and variable, keeping the last occurrence in the latest file that contains the key."""
    key_columns = ["year", "firm_id", "variable"]
    value_columns = ["amount", "withheld", "source_file"]
    order_by = [*VERSION_COLUMNS, "line_no"]
    return get_latest_per_key(
        cleaned_df.select(*key_columns, *value_columns, *order_by),
        key_columns,
        order_by,
    ).select(*key_columns, *value_columns)
