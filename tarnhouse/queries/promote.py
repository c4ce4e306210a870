"""Queries that promote sources through bronze to gold in a scratch lake and read the results from gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.catalog.tables import run_sql
from tarnhouse.lake import ROOT_FOLDER, Lake
from tarnhouse.operators.comparison import compare_copy
from tarnhouse.operators.csv_union import SOURCE_KEY_COLUMN
from tarnhouse.operators.profiling import count_values, count_values_per_group
from tarnhouse.operators.reshape import cast_columns
from tarnhouse.plans import inferred, maintain, promote
from tarnhouse.plans.ingest import FileSource, Source
from tarnhouse.plans.refresh import refresh
from tarnhouse.queries import inputs
from tarnhouse.queries.texts import statement
from tarnhouse.sources.tables import load_for_parsing, load_table

# Schema inference picks the narrowest type that fits the current data. These types give consumers a stable schema.
RESEARCH_TYPES = {
    "research_id": "bigint",
    "firm_id": "bigint",
    "industry_id": "bigint",
    "started_on": "date",
    "ended_on": "date",
    "staff": "int",
    "spend": "double",
    "public_share": "double",
    "is_audited": "boolean",
    "updated_at": "timestamp_ntz",
}


def _ingest_and_promote(
    spark: SparkSession, source: Source, dataset: str, promotion: promote.Promotion
) -> DataFrame:
    lake = Lake.scratch(spark, pack_objects=True)
    source.land(lake)
    return promote.promote(lake, dataset, promotion)


def _build_gold_research(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _ingest_and_promote(
        spark, inputs.sql_source(spark, sf_dir), "research", promote.research_projects
    )


def promote_annual_enterprise(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promote all records from the ingested enterprise files, with Value cast to a float or null."""
    lake = Lake.scratch(spark)
    inputs.file_source(spark, sf_dir).land(lake)
    gold_df = promote.promote(
        lake, "annual_enterprise_2021", promote.enterprise_figures
    )
    return gold_df.toDF(*(name.lower() for name in gold_df.columns))


def promote_mixed_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all CSV files without a key prefix, union them in gold, and count values per file and column."""
    lake = Lake.scratch(spark)
    files = inputs.load_local_files(spark, sf_dir)
    FileSource(files.where(F.col("file_path").endswith(".csv")), ROOT_FOLDER).land(lake)
    gold_df = promote.promote(lake, "mixed_csv", inferred.from_mixed_csv())
    counts = count_values_per_group(gold_df, SOURCE_KEY_COLUMN).withColumnRenamed(
        SOURCE_KEY_COLUMN, "object_key"
    )
    return counts.replace("timestamp_ntz", "timestamp", "col_type")


def promote_research(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promote all records from the ingested research extract, parsing its text into typed columns."""
    return cast_columns(_build_gold_research(spark, sf_dir), RESEARCH_TYPES)


def audit_research_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the values preserved, lost or changed in each research column after loading to gold via CSV."""
    audit = compare_copy(
        load_table(spark, sf_dir, "research"),
        _build_gold_research(spark, sf_dir),
        "research_id",
    )
    return audit.drop("source_type", "copy_type")


def promote_colors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promote the ingested collection dumps and return each document's unwrapped ID, name and value."""
    lake = Lake.scratch(spark, pack_objects=True)
    inputs.store_dumps(lake, sf_dir)
    return promote.promote(lake, "cores", promote.dumped_colors).select(
        "_id", "color", "value"
    )


def promote_inferred_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promote the exported color documents to gold with an inferred nested schema and string IDs."""
    source = inputs.collection_source(spark, sf_dir)
    return _ingest_and_promote(
        spark, source, "color_documents", inferred.from_collection(source.key)
    )


def promote_api_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promote all currency entries from the ingested API snapshots."""
    return _ingest_and_promote(
        spark, inputs.api_source(spark, sf_dir), "api_json", promote.api_rates
    )


def promote_inferred_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promote each currency entry with its key and a column for every field seen in the API responses."""
    source = inputs.api_source(spark, sf_dir)
    return _ingest_and_promote(
        spark,
        source,
        "rates",
        inferred.from_keyed_records(source.key, "$.bpi", "entry_key"),
    )


def promote_keyed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promote the schemaless stock feeds and return the type and value count of each inferred column."""
    lake = Lake.scratch(spark, pack_objects=True)
    feeds = load_for_parsing(spark, sf_dir, "keyed_documents")
    lake.objects("stock").put(
        feeds.selectExpr("string(document_id) AS object_key", "binary(body) AS content")
    )
    gold_df = promote.promote(
        lake, "stock", inferred.from_keyed_records("stock", key_as="article_code")
    )
    return count_values(gold_df)


def promote_via_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the enterprise records into silver, then promote one exact value per firm, year and variable."""
    lake = Lake.scratch(spark)
    promote.clean_into_silver(lake, inputs.load_local_files(spark, sf_dir))
    return promote.promote(
        lake, "enterprise_figures", promote.current_enterprise_figures
    )


def refresh_lake_and_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest, promote and crawl all sources, then compare yearly reported research outlay to project spend in SQL."""
    lake = Lake.scratch(spark, pack_objects=True)
    refresh(lake, inputs.build_all_sources(spark, sf_dir))
    return run_sql(spark, lake.database, statement("outlay_beside_spend"))


def merge_research_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the change log's inserts, updates and deletes into the gold research table and return the result."""
    lake = Lake.scratch(spark)
    lake.in_gold("research").overwrite(load_table(spark, sf_dir, "research"))
    changes = load_table(spark, sf_dir, "research_changes")
    return maintain.merge_changes(
        lake, "research", changes, key="research_id", version="updated_at"
    )
