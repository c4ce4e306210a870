"""Promote raw bronze data to typed Parquet datasets in gold.

A promotion is a function that takes a lake and returns the rows of one dataset. It reads only ingested data,
so it can run independently and is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions import numbers, variants
from tarnhouse.functions.text import decode_utf8
from tarnhouse.lake import Lake
from tarnhouse.operators.reshape import with_parsed_json
from tarnhouse.operators.text_files import explode_block_lines, with_csv_fields
from tarnhouse.plans.ingest import ApiSource, FileSource, read_exported_json
from tarnhouse.session import materialize, run_concurrently
from tarnhouse.storage import folders, formats
from tarnhouse.subjects import colors, enterprises, rates

Promotion = Callable[[Lake], DataFrame]

# Bronze keys for the SQL extract, the collection export and the collection's dump folder.
RESEARCH_EXTRACT = "research.csv"
COLOR_EXPORT = "cores.json"
COLOR_DUMPS = "color_dumps"


@dataclass(frozen=True)
class PartitionedPromotion:
    """A promotion whose output is partitioned by `columns` to enable partition pruning."""

    promotion: Promotion
    columns: Sequence[str]

    def __call__(self, lake: Lake) -> DataFrame:
        return self.promotion(lake)


def enterprise_figures(lake: Lake) -> DataFrame:
    """Parse all records from the ingested annual enterprise files, casting `Value` to float."""
    blocks_df = lake.objects(FileSource.key).read_line_blocks(
        enterprises.is_enterprise_file(F.col("object_key"))
    )
    records_df = with_csv_fields(explode_block_lines(blocks_df), enterprises.FIELDS)
    return enterprises.cast_records(records_df).select(*enterprises.FIELDS)


def research_projects(lake: Lake) -> DataFrame:
    """Read the research extract with inferred types. Free-text columns stay strings even if they are all digits."""
    text_columns = ("project_code", "title", "discipline", "stage", "notes")
    extract_df = formats.read_csv(
        lake.spark,
        lake.in_bronze(RESEARCH_EXTRACT).location(),
        text_columns=text_columns,
    )
    return extract_df.withColumn(
        "project_code", numbers.parse_integer(F.col("project_code"))
    )


def read_exported_documents(lake: Lake, key: str) -> DataFrame:
    """Read an export as one row per `document`. Each line or element must be a document or an array of documents.

    An export is a full snapshot, so a partial load must not be treated as complete. Any other content fails the job
    with the export key and the offending text, leaving gold unchanged.
    """
    text, document = F.col("value"), F.col("document")
    variants.allow_duplicate_keys(lake.spark)
    parsed_array = F.coalesce(
        variants.parse_strict_json(text, "array<variant>"),
        F.expr("array(CAST(NULL AS variant))"),
    )
    documents = F.when(text.rlike(r"\A\s*+\["), parsed_array).otherwise(
        F.array(variants.parse_strict_json(text))
    )
    parse_error = F.raise_error(
        F.concat(F.lit(f"The export {key} is unreadable at: "), "opening")
    )
    raw_json_df = (
        read_exported_json(lake, key)
        .where(text.rlike(r"\S"))
        .withColumn("opening", F.substring(text, 1, 80))
    )
    return raw_json_df.select("opening", F.explode(documents).alias("document")).select(
        F.when(variants.is_object(document), document)
        .otherwise(parse_error)
        .alias("document")
    )


def exported_colors(lake: Lake) -> DataFrame:
    """Return the color records from the latest collection export."""
    return colors.to_color_rows(read_exported_documents(lake, COLOR_EXPORT))


def dumped_colors(lake: Lake) -> DataFrame:
    """Return the color records from all ingested dumps. Files that are not a complete JSON array are quarantined by name."""
    dumps_df = (
        lake.objects(COLOR_DUMPS)
        .read()
        .selectExpr("object_key", "string(content) AS dump_json")
    )
    parsed_df = materialize(colors.parse_dumps(dumps_df))
    lake.quarantine(COLOR_DUMPS).overwrite(colors.find_malformed_dumps(parsed_df))
    return colors.to_color_rows(colors.explode_documents(parsed_df))


def api_rates(lake: Lake) -> DataFrame:
    """Return one row per currency entry in the ingested API snapshots."""
    return rates.extract_rate_rows(
        with_parsed_json(
            lake.objects(ApiSource.key).read(), decode_utf8(F.col("content"))
        )
    )


STANDARD_PROMOTIONS: Mapping[str, Promotion] = {
    "annual_enterprise_2021": enterprise_figures,
    "research": research_projects,
    "cores": exported_colors,
    "api_json": api_rates,
}


def promote(lake: Lake, dataset: str, promotion: Promotion) -> DataFrame:
    """Overwrite a gold dataset with the promotion's output and return the stored result."""
    if folders.paths_overlap(lake.spark, lake.bronze, lake.gold):
        raise ValueError(
            f"The target zone {lake.gold} must be apart from the source zone {lake.bronze}."
        )
    partition_by = (
        promotion.columns if isinstance(promotion, PartitionedPromotion) else ()
    )
    return lake.in_gold(dataset).overwrite(promotion(lake), partition_by)


def promote_all(
    lake: Lake, promotions: Mapping[str, Promotion] = STANDARD_PROMOTIONS
) -> dict[str, DataFrame]:
    """Rebuild the given gold datasets concurrently and return the stored results by name."""
    return run_concurrently(
        lake.spark,
        {
            name: partial(promote, lake, name, promotion)
            for name, promotion in promotions.items()
        },
    )


def validate_api_responses(
    lake: Lake, responses_df: DataFrame, name: str = "api_payloads"
) -> DataFrame:
    """Return the validation result for each distinct response, quarantining invalid ones with their bodies."""
    validated_df = rates.with_validation_results(responses_df).withColumn(
        "body", F.expr("IF(verdict = 'ok', NULL, body)")
    )
    validated_df = materialize(validated_df.distinct())
    lake.quarantine(name).overwrite(validated_df.where("verdict <> 'ok'"))
    return validated_df.select("response_id", "verdict", "n_entries", "n_bad")


def clean_into_silver(
    lake: Lake, files_df: DataFrame, dataset: str = "enterprise_records"
) -> None:
    """Write valid records from the latest enterprise files to silver and quarantine the rest."""
    cleaned_df = enterprises.clean_records(enterprises.parse_latest_records(files_df))
    cleaned_df = materialize(
        cleaned_df.withColumn("line", F.expr("IF(is_usable, NULL, line)"))
    )
    valid_df = cleaned_df.where("is_usable").drop("is_usable", "line")
    rejected_df = cleaned_df.where("NOT is_usable").select(
        "file_path", "line_no", "line"
    )
    steps = {
        "silver": partial(lake.in_silver(dataset).overwrite, valid_df),
        "quarantine": partial(lake.quarantine(dataset).overwrite, rejected_df),
    }
    run_concurrently(lake.spark, steps)


def current_enterprise_figures(
    lake: Lake, dataset: str = "enterprise_records"
) -> DataFrame:
    """Return the latest exact value per firm, year and variable, reading only from silver."""
    return enterprises.get_latest_figures(lake.in_silver(dataset).read())
