"""Analytical queries over the research projects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators import profiling
from tarnhouse.operators.comparison import find_orphan_keys
from tarnhouse.queries import inputs
from tarnhouse.sources.tables import load_for_parsing, load_table
from tarnhouse.subjects import enterprises, research


def _load_projects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "research")


def profile_gold_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the null count, distinct count, range and lengths of each project column."""
    return profiling.profile_columns(
        load_for_parsing(spark, sf_dir, "research", "research_id")
    )


def find_unknown_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orphaned firm and industry foreign keys in the projects, firms and enterprise figures."""
    firms = load_table(spark, sf_dir, "firms")
    industries = load_table(spark, sf_dir, "industries")
    figures = enterprises.cast_records(
        enterprises.parse_latest_records(inputs.load_local_files(spark, sf_dir))
    )
    firm_ids = firms.select("firm_id")
    industry_ids = industries.select("industry_id")
    orphans = {
        "research": find_orphan_keys(
            _load_projects(spark, sf_dir),
            {"firm_id": firm_ids, "industry_id": industry_ids},
        ),
        "firms": find_orphan_keys(
            firms, {"owner_id": firm_ids, "industry_id": industry_ids}
        ),
        "figures": find_orphan_keys(
            figures,
            {"Firm_id": firm_ids, "Industry_code": industries.select("industry_code")},
        ),
    }
    return reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias("table_name"), "*")
            for name, df in orphans.items()
        ),
    )


def approx_distinct_firms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate distinct counts of firms and titles, per start year and overall."""
    period = F.expr("coalesce(string(year(started_on)), 'unknown')")
    projects = _load_projects(spark, sf_dir).withColumn("period", period)
    return profiling.estimate_distinct(
        projects, "period", "all", approx_firms="firm_id", approx_titles="title"
    )


def sample_gold_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the projects."""
    projects = _load_projects(spark, sf_dir).select(
        "research_id", "firm_id", "stage", "spend"
    )
    return profiling.sample_by_key(projects, ["research_id"], fraction=0.1)


def impute_research_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing project spend from the relationship between spend and staff in each discipline."""
    return research.impute_missing_spend(_load_projects(spark, sf_dir))


def rollup_industry_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up project counts and spend through the industry hierarchy."""
    return research.compute_industry_totals(
        load_table(spark, sf_dir, "industries"), _load_projects(spark, sf_dir)
    )


def resolve_firm_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each firm's ultimate owner, with the size and total research spend of its group."""
    return research.firm_groups(
        load_table(spark, sf_dir, "firms"), _load_projects(spark, sf_dir)
    )
