"""Transformations for the colour collection: Extended JSON documents, dumps and palette clustering.

A dump is a row of `object_key`, `dumped_at` and `dump_json`, a string holding a JSON array of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions import extended_json, variants
from tarnhouse.functions.text import bind, is_full_match
from tarnhouse.operators import kmeans
from tarnhouse.operators.groups import get_latest_per_key
from tarnhouse.session import materialize

VERSION_COLUMNS = ("dumped_at", "object_key", "doc_no")
CHANNELS = ("red", "green", "blue")


def parse_dumps(dumps_df: DataFrame) -> DataFrame:
    """Replace `dump_json` with a parsed `elements` column, which is null unless the dump is a valid JSON array."""
    variants.allow_duplicate_keys(dumps_df.sparkSession)
    return dumps_df.withColumn(
        "elements", variants.parse_strict_json(F.col("dump_json"), "array<variant>")
    ).drop("dump_json")


def explode_documents(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed dumps into one row per `document`, with its one-based position as `doc_no`."""
    return (
        parsed_df.select(
            "*", F.posexplode_outer("elements").alias("doc_no", "document")
        )
        .drop("elements")
        .where(variants.is_object(F.col("document")))
        .withColumn("doc_no", F.col("doc_no") + 1)
    )


def find_malformed_dumps(parsed_df: DataFrame) -> DataFrame:
    """Return the `object_key` of each dump that is truncated or is not a JSON array."""
    return parsed_df.where("elements IS NULL").select("object_key")


def _core_columns() -> list[Column]:
    document = F.col("document")
    return [
        extended_json.document_id(document).alias("_id"),
        variants.string(document, "$.color").alias("color"),
        variants.string(document, "$.value").alias("value"),
    ]


def to_color_rows(documents_df: DataFrame) -> DataFrame:
    """Convert documents to typed rows with a fixed schema.

    Unknown fields, and known fields with an unexpected type, are kept as a JSON object in `other_fields`.
    Inferring a column for each would let a single irregular document change the table schema.
    """
    document = F.col("document")

    def to_string_array(tags: Column) -> Column:
        is_string_array = F.forall(
            tags, lambda tag: variants.json_type(tag).isin("string", "null")
        )
        return F.when(is_string_array, tags.cast("array<string>"))

    swatch = F.struct(
        variants.string(document, "$.swatch.finish").alias("finish"),
        extended_json.extract_double(document, "$.swatch.opacity").alias("opacity"),
    )
    typed_df = documents_df.select(
        *_core_columns(),
        bind(variants.elements(document, "$.tags"), to_string_array).alias("tags"),
        F.when(variants.is_object(document, "$.swatch"), swatch).alias("swatch"),
        extended_json.extract_long(document, "$.uses").alias("uses"),
        extended_json.extract_date(document, "$.added").alias("added"),
        document,
    )
    parsed_fields = F.array_compact(
        F.array(
            *(
                F.expr(f"IF({name} IS NULL, NULL, '{name}')")
                for name in typed_df.columns[:-1]
            )
        )
    )
    other_fields = F.map_filter(
        variants.members(document),
        lambda name, value: ~F.array_contains(parsed_fields, name)
        & ~F.is_variant_null(value),
    )
    return typed_df.withColumn(
        "other_fields", F.nullif(F.to_json(other_fields), F.lit("{}"))
    ).drop("document")


def unwrap_documents(documents_df: DataFrame) -> DataFrame:
    """Extract each document's ID, ID creation time, use count and date added as natively typed columns."""
    document = F.col("document")
    return documents_df.select(
        "object_key",
        "doc_no",
        extended_json.document_id(document).alias("_id"),
        extended_json.creation_time(document).alias("id_time"),
        extended_json.extract_long(document, "$.uses").alias("uses"),
        extended_json.extract_date(document, "$.added").alias("added_at"),
    )


def get_latest_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the latest version of each document with a non-null ID, and its version count as `n_versions`."""
    versions_df = explode_documents(parsed_df).select(
        F.inline(F.array(F.struct(*_core_columns()))), *VERSION_COLUMNS
    )
    return get_latest_per_key(
        versions_df.where("_id IS NOT NULL"),
        ["_id"],
        VERSION_COLUMNS,
        count_as="n_versions",
    )


def reconcile(live_df: DataFrame, dumps_df: DataFrame) -> DataFrame:
    """Return the documents added, removed or changed in `live_df` (`_id`, `color`, `value`) since last dumped."""
    old_df = get_latest_documents(parse_dumps(dumps_df)).selectExpr(
        "_id", "struct(color, value) AS old"
    )
    new_df = live_df.selectExpr("_id", "struct(color, value) AS new")
    return (
        old_df.join(new_df, "_id", "full")
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            "_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            "old.color AS old_color",
            "old.value AS old_value",
            "new.color AS new_color",
            "new.value AS new_value",
        )
    )


def with_rgb_channels(colors_df: DataFrame) -> DataFrame:
    """Keep the colours whose `hex_value` is `#rgb` or `#rrggbb`, and add `red`, `green` and `blue` (0 to 255)."""
    hex_value = F.col("hex_value")
    expanded_hex = F.regexp_replace(hex_value, r"\A#(.)(.)(.)\z", "#$1$1$2$2$3$3")
    channels = {
        name: F.conv(F.substring(expanded_hex, 2 + 2 * index, 2), 16, 10).cast("int")
        for index, name in enumerate(CHANNELS)
    }
    return colors_df.where(
        is_full_match(hex_value, r"#(?:\p{XDigit}{3}){1,2}")
    ).withColumns(channels)


def with_palette(colors_df: DataFrame) -> DataFrame:
    """Assign each RGB colour to the nearest of eight k-means centroids, initialized from the RGB cube's octants."""
    color_counts_df = materialize(colors_df.groupBy(*CHANNELS).count())
    octant = F.expr("struct(red > 127, green > 127, blue > 127)")
    centroids = kmeans.fit_centroids(
        color_counts_df, CHANNELS, "count", octant, k=8, tolerance=1.5
    )
    centroid_columns = {
        f"centre_{name}": F.col("centre")[index] for index, name in enumerate(CHANNELS)
    }
    return (
        kmeans.with_nearest_centroid(colors_df, CHANNELS, centroids)
        .withColumns(centroid_columns)
        .drop("centre", "distance")
    )
