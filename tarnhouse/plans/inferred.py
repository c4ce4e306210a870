"""Generic promotions that infer the schema from the data, so new datasets need no custom code.

Inference requires an extra pass, and a single unexpected value can change a column's type. Use `casts` to pin
the types that downstream consumers depend on. Values that fail the cast become null.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.functions import variants
from tarnhouse.functions.text import decode_utf8
from tarnhouse.lake import ROOT_FOLDER, Lake
from tarnhouse.operators import reshape
from tarnhouse.operators.csv_union import union_csv_by_name
from tarnhouse.operators.json_schema import (
    expand_nested_fields,
    expand_top_level_fields,
)
from tarnhouse.plans.promote import Promotion, read_exported_documents
from tarnhouse.session import materialize
from tarnhouse.storage import formats
from tarnhouse.storage.versions import Snapshot


def from_csv(
    source: str,
    schema: str | None = None,
    text_columns: Collection[str] = (),
    casts: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> Promotion:
    """Build a promotion that reads the CSV files at `source`, a path or glob in bronze, with `formats.read_csv`."""

    def promotion(lake: Lake) -> DataFrame:
        uri = Snapshot.current(
            lake.spark, f"{lake.bronze.rstrip('/')}/{source}"
        ).location
        return reshape.cast_columns(
            formats.read_csv(lake.spark, uri, schema, text_columns, multiline),
            casts or {},
        )

    return promotion


def from_mixed_csv(
    source: str = ROOT_FOLDER,
    report_as: str = "mixed_csv",
    casts: Mapping[str, str] | None = None,
) -> Promotion:
    """Build a promotion that unions all `.csv` objects under `source` with `csv_union.union_csv_by_name`.

    Files that are not valid UTF-8 are skipped, and their keys are quarantined under `report_as`.
    """

    def promotion(lake: Lake) -> DataFrame:
        blocks_df = materialize(
            lake.objects(source).read_line_blocks(F.col("object_key").endswith(".csv"))
        )
        invalid_keys_df = (
            blocks_df.where(~F.is_valid_utf8(F.col("content").cast("string")))
            .select("object_key")
            .distinct()
        )
        valid_blocks_df = blocks_df.join(
            lake.quarantine(report_as).overwrite(invalid_keys_df),
            "object_key",
            "left_anti",
        )
        return reshape.cast_columns(union_csv_by_name(valid_blocks_df), casts or {})

    return promotion


def from_collection(
    source: str, schema: str | None = None, casts: Mapping[str, str] | None = None
) -> Promotion:
    """Build a promotion that reads the collection export `source` and expands all nested fields.

    `_id` is a string: ObjectIds become their hex digits, strings are unchanged, and other IDs are serialized as JSON.
    """

    def promotion(lake: Lake) -> DataFrame:
        documents_df = read_exported_documents(lake, source).selectExpr(
            "variant_get(document, '$._id') AS _id", "document"
        )
        unwrapped_df = reshape.unwrap_field(documents_df, "_id", "$oid")
        expanded_df = expand_nested_fields(
            unwrapped_df, "document", schema and StructType.fromDDL(schema)
        )
        return reshape.cast_columns(expanded_df, casts or {})

    return promotion


def from_keyed_records(
    source: str,
    path: str = "$",
    key_as: str | None = None,
    casts: Mapping[str, str] | None = None,
) -> Promotion:
    """Build a promotion that explodes the JSON object at `path` in each `source` document into one row per record.

    `{"a": {"x": 1}, "b": {"y": 2}}` produces two rows with columns x and y. The record keys are dropped
    unless `key_as` specifies an output column for them.
    """

    def promotion(lake: Lake) -> DataFrame:
        documents_df = reshape.with_parsed_json(
            lake.objects(source).read(), decode_utf8(F.col("content"))
        ).select("document")
        entries_df = reshape.object_to_rows(
            reshape.select_json_path(documents_df, path), "document", "_name", "_record"
        )
        records_df = entries_df.where(variants.is_object(F.col("_record")))
        projected_df = (
            records_df.withColumnRenamed("_name", key_as)
            if key_as
            else records_df.drop("_name")
        )
        return reshape.cast_columns(
            expand_top_level_fields(projected_df, "_record"), casts or {}
        )

    return promotion
