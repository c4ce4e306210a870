"""SQL queries over registered tables. Each statement is a file in `statements` that documents how it scales."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.catalog import tables
from tarnhouse.functions.variants import allow_duplicate_keys
from tarnhouse.lake import Lake
from tarnhouse.queries.texts import statement
from tarnhouse.session import create_scratch_folder
from tarnhouse.sources.tables import load_table, table_uri

ACTIVE_PROJECTS_VIEW = """
    CREATE VIEW active_projects AS
    SELECT research_id, firm_name, spend FROM research JOIN firms USING (firm_id) WHERE stage = 'active'
"""


def mount(spark: SparkSession, sf_dir: str, *names: str, prefix: str = "gold") -> str:
    """Register source tables in place in a new database, to isolate runs, and return the database name."""
    database = f"{prefix}_{uuid.uuid4().hex[:12]}"
    tables.attach_tables(
        spark,
        database,
        create_scratch_folder(spark, prefix),
        {name: table_uri(sf_dir, name) for name in names},
    )
    return database


def _run_named_query(
    spark: SparkSession, sf_dir: str, query_name: str, *names: str, **params: object
) -> DataFrame:
    return tables.run_sql(
        spark, mount(spark, sf_dir, *names), statement(query_name), params
    )


def create_lake_with_table(spark: SparkSession, sf_dir: str, name: str) -> Lake:
    """Create a scratch lake with a registered copy of one source table in its gold zone."""
    lake = Lake.scratch(spark)
    lake.in_gold(name).overwrite(load_table(spark, sf_dir, name))
    tables.attach_tables(
        spark, lake.database, lake.gold, {name: lake.in_gold(name).uri}
    )
    return lake


def run_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return spend per discipline for one area and period, passed as bind parameters."""
    params = {"area": "Pellin's Reach", "since": date(2020, 1, 1)}
    return _run_named_query(
        spark, sf_dir, "discipline_spend_in_area", "research", "firms", **params
    )


def insert_into_external(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append changed projects to an external gold table with SQL and return the updated totals per stage."""
    lake = create_lake_with_table(spark, sf_dir, "research")
    tables.register_table(
        spark, lake.database, "research_changes", table_uri(sf_dir, "research_changes")
    )
    tables.run_sql(spark, lake.database, statement("append_changed_projects"))
    return tables.run_sql(spark, lake.database, statement("stage_totals"))


def create_table_as(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create an ORC table of spend per firm and year with CTAS and return its rows."""
    database = mount(spark, sf_dir, "research")
    return tables.create_table_as(
        spark, database, "firm_year_spend", statement("firm_year_spend")
    )


def attach_namespace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue per nation and year by joining gold orders to TPC-H tables in a second database."""
    lake = create_lake_with_table(spark, sf_dir, "orders")
    tpch_db = mount(
        spark, sf_dir, "lineitem", "customer", "nation", "region", prefix="tpch"
    )
    return tables.run_sql(
        spark, lake.database, statement("revenue_by_nation", mounted=tpch_db)
    )


def retail_sales_by_segment(lake: Lake, retail_folder: str) -> DataFrame:
    """Register a folder's TPC-DS tables in a second database and return store sales by the lake's customer segments."""
    tpcds_db = mount(
        lake.spark, retail_folder, "store_sales", "date_dim", "item", prefix="tpcds"
    )
    return tables.run_sql(
        lake.spark,
        lake.database,
        statement("category_sales_by_segment", mounted=tpcds_db),
    )


def sql_views_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a view over two tables and return the catalog's column metadata and row counts for all three."""
    database = mount(spark, sf_dir, "research", "firms")
    tables.run_sql(spark, database, ACTIVE_PROJECTS_VIEW)
    columns = tables.list_columns(spark, database).replace(
        "timestamp_ntz", "timestamp", "data_type"
    )
    return columns.join(
        tables.count_rows(spark, database, ["research", "firms", "active_projects"]),
        "relation_name",
    )


def sql_filter_project(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return unaudited running projects that are large or cite a grant, with their spend band."""
    return _run_named_query(spark, sf_dir, "unaudited_running_projects", "research")


def sql_join_inner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join projects to their firm and industry details."""
    return _run_named_query(
        spark, sf_dir, "projects_with_details", "research", "firms", "industries"
    )


def sql_join_outer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the firms table with the projects using an outer join."""
    return _run_named_query(
        spark, sf_dir, "firms_against_projects", "research", "firms"
    )


def sql_join_semi_anti(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return firms that have an active project but no audited project that started recently."""
    return _run_named_query(spark, sf_dir, "firms_due_for_audit", "research", "firms")


def sql_join_theta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each finished project, return the count and spend of the projects its firm started while it ran."""
    return _run_named_query(spark, sf_dir, "projects_started_meanwhile", "research")


def sql_subquery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return projects whose spend exceeds both twice their industry's mean and the overall mean."""
    return _run_named_query(spark, sf_dir, "unusually_costly_projects", "research")


def sql_aggregate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate project counts and spend by industry and stage."""
    return _run_named_query(spark, sf_dir, "industry_stage_summary", "research")


def sql_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact distinct counts per discipline to detect duplicate projects."""
    return _run_named_query(spark, sf_dir, "distinct_counts_per_discipline", "research")


def sql_grouping_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return project totals for every combination of area, start year and stage."""
    return _run_named_query(spark, sf_dir, "project_cube", "research", "firms")


def sql_window_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each project's row number, rank, dense rank and quartile by spend within its firm."""
    return _run_named_query(spark, sf_dir, "spend_ranks", "research")


def sql_window_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each project with the previous and next projects and its firm's cumulative and rolling 90-day spend."""
    return _run_named_query(spark, sf_dir, "spend_over_time", "research")


def sql_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the second page of 100 projects, ordered by descending spend."""
    return _run_named_query(
        spark, sf_dir, "costliest_projects_page", "research", page_size=100, skipped=100
    )


def sql_set_ops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply UNION, INTERSECT and EXCEPT, with and without duplicates, to the firm-industry pairs of two years."""
    return _run_named_query(spark, sf_dir, "pairs_in_two_years", "research")


def sql_string_fns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize project titles and extract grant numbers from project notes."""
    return _run_named_query(spark, sf_dir, "tidy_titles", "research")


def sql_date_fns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive calendar fields, durations and review dates for projects."""
    return _run_named_query(spark, sf_dir, "project_calendar", "research")


def sql_math_fns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-person, floored and logarithmic cost metrics without failing on zero or negative inputs."""
    return _run_named_query(spark, sf_dir, "cost_figures", "research")


def sql_collection_fns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return usage statistics and the most frequently co-occurring tag for each color tag."""
    return _run_named_query(spark, sf_dir, "tag_usage", "colors")


def sql_json_fns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract typed fields from each firm's JSON profile and build a compact JSON summary."""
    allow_duplicate_keys(spark)
    return _run_named_query(spark, sf_dir, "firm_profiles", "firms")
