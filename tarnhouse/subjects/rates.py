"""Parse price index API snapshots: JSON envelopes around `bpi`, an object with one entry per currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions import times, variants
from tarnhouse.functions.text import bind
from tarnhouse.operators.groups import get_latest_per_key
from tarnhouse.operators.reshape import (
    with_pushdown_barrier,
    object_to_rows,
    with_parsed_json,
)

# String fields of a currency entry; its only other field is the numeric rate_float.
ENTRY_STRING_FIELDS = ("code", "symbol", "rate", "description")


def parse_snapshots(responses: DataFrame) -> DataFrame:
    """Parse HTTP 200 response bodies into `document`, dropping invalid JSON. Duplicates are retained."""
    successful = responses.where("http_status = 200").select(
        "response_id", "fetched_at", "body"
    )
    return (
        with_parsed_json(successful, F.col("body"))
        .where("document IS NOT NULL")
        .drop("body")
    )


def _parse_quoted_at(document: Column) -> Column:
    return bind(variants.string(document, "$.time.updatedISO"), times.parse_iso_time)


def extract_rate_rows(documents: DataFrame) -> DataFrame:
    """Flatten each currency entry into one row, excluding its key and the envelope fields."""
    entry = F.col("entry")
    entries = object_to_rows(documents, "document", "currency", "entry", "$.bpi").where(
        variants.is_object(entry)
    )
    string_columns = (
        variants.string(entry, f"$.{name}").alias(name) for name in ENTRY_STRING_FIELDS
    )
    return entries.select(
        *string_columns, variants.number(entry, "$.rate_float").alias("rate_float")
    )


def extract_envelopes(responses: DataFrame, currency: str) -> DataFrame:
    """Return each snapshot's metadata, quote time, age at fetch time and `rate` for the given currency."""
    document = F.col("document")
    return (
        parse_snapshots(responses)
        .where(variants.is_object(document))
        .withColumn("quoted_at", _parse_quoted_at(document))
        .select(
            "response_id",
            variants.string(document, "$.chartName").alias("chart"),
            variants.string(document, "$.disclaimer").alias("disclaimer"),
            variants.string(document, "$.time.updated").alias("updated_text"),
            "quoted_at",
            times.seconds_between(F.col("quoted_at"), F.col("fetched_at")).alias(
                "age_seconds"
            ),
            variants.number(document, f"$.bpi['{currency}'].rate_float").alias("rate"),
        )
        .distinct()
    )


def explode_entry_fields(responses: DataFrame) -> DataFrame:
    """Return one row per field of each currency entry, with its JSON type, without assuming a fixed schema."""
    entries = object_to_rows(
        parse_snapshots(responses), "document", "entry_key", "entry", "$.bpi"
    )
    fields = object_to_rows(entries, "entry", "field_name", "field")
    return (
        fields.withColumn("json_type", variants.json_type(F.col("field")))
        .selectExpr(
            "response_id",
            "entry_key",
            "field_name",
            "json_type",
            "IF(json_type IN ('string', 'boolean'), CAST(field AS string), NULL) AS text_value",
            "IF(json_type = 'number', CAST(field AS double), NULL) AS number_value",
        )
        .distinct()
    )


def with_validation_results(responses: DataFrame) -> DataFrame:
    """Validate each response for promotion, adding its `verdict` and its total and invalid entry counts."""

    def is_invalid_entry(currency: Column, entry: Column) -> Column:
        is_valid = (variants.string(entry, "$.code") == currency) & variants.number(
            entry, "$.rate_float"
        ).isNotNull()
        for field in ENTRY_STRING_FIELDS[1:]:
            is_valid &= variants.string(entry, f"$.{field}").isNotNull()
        return ~is_valid.eqNullSafe(True)

    parsed = with_parsed_json(responses, F.expr("IF(http_status = 200, body, NULL)"))
    with_counts = with_pushdown_barrier(
        parsed, "entries", variants.members(F.col("document"), "$.bpi")
    ).withColumns(
        {
            "n_entries": F.array_size(F.map_keys("entries")),
            "n_bad": F.array_size(
                F.map_keys(F.map_filter("entries", is_invalid_entry))
            ),
        }
    )
    verdict_expr = """
        CASE WHEN http_status IS NULL THEN 'no_answer'
             WHEN http_status <> 200 THEN 'bad_status'
             WHEN document IS NULL THEN 'invalid_json'
             WHEN entries IS NULL THEN 'no_bpi'
             WHEN n_entries = 0 THEN 'empty_bpi'
             WHEN n_bad > 0 THEN 'bad_entry'
             ELSE 'ok' END
    """
    return with_counts.withColumn("verdict", F.expr(verdict_expr)).drop(
        "document", "entries"
    )


def _explode_rates(snapshots: DataFrame) -> DataFrame:
    entries = object_to_rows(snapshots, "document", "currency", "entry", "$.bpi")
    return with_pushdown_barrier(
        entries, "rate", variants.number(F.col("entry"), "$.rate_float")
    ).drop("entry")


def extract_quotes(responses: DataFrame) -> DataFrame:
    """Return quotes with non-null `chart`, `currency`, `quoted_at`, `rate` and `response_id`. Duplicates are retained."""
    document = F.col("document")
    chart = variants.string(document, "$.chartName")
    envelope = F.struct(
        chart.alias("chart"), _parse_quoted_at(document).alias("quoted_at")
    )
    entries = _explode_rates(
        with_pushdown_barrier(parse_snapshots(responses), "envelope", envelope)
    )
    return entries.select(
        "envelope.chart", "currency", "envelope.quoted_at", "rate", "response_id"
    ).dropna()


def compute_daily_candles(quotes: DataFrame) -> DataFrame:
    """Compute OHLC rates per chart, currency and UTC day, using the latest response for each quote timestamp."""
    candles = (
        quotes.groupBy("chart", "currency", "quoted_at")
        .agg(F.max_by("rate", "response_id").alias("rate"))
        .groupBy(
            "chart", "currency", F.col("quoted_at").cast("date").alias("quote_day")
        )
        .agg(
            F.min_by("rate", "quoted_at").alias("open_rate"),
            F.max("rate").alias("high_rate"),
            F.min("rate").alias("low_rate"),
            F.max_by("rate", "quoted_at").alias("close_rate"),
            F.count("*").alias("n_quotes"),
        )
    )
    # Skew is not a concern: after aggregation, each window partition has only one row per day.
    daily_window = Window.partitionBy("chart", "currency").orderBy("quote_day")
    return candles.withColumn("prev_close", F.lag("close_rate").over(daily_window))


def extract_exchange_rates(responses: DataFrame, base: str) -> DataFrame:
    """Return `rate` and `base_rate` per currency and fetch time, from the latest snapshot where both are positive."""
    base_rate = variants.number(F.col("document"), f"$.bpi['{base}'].rate_float")
    snapshots = with_pushdown_barrier(
        parse_snapshots(responses), "base_rate", base_rate
    ).where("base_rate > 0")
    valid_rates = (
        _explode_rates(snapshots)
        .where("rate > 0")
        .withColumnRenamed("response_id", "rate_response_id")
    )
    return get_latest_per_key(
        valid_rates, ["currency", "fetched_at"], ["rate_response_id"]
    )
