"""Aggregate research projects by industry and firm ownership, and impute missing spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.numbers import sum_amounts
from tarnhouse.functions.text import label
from tarnhouse.operators import hierarchy
from tarnhouse.operators.groups import prepare_for_skew_join, with_group_totals


def compute_industry_totals(industries: DataFrame, research: DataFrame) -> DataFrame:
    """Return each industry's ancestor and descendant counts, with projects and spend rolled up over its subtree."""
    direct_totals = research.groupBy(F.col("industry_id").alias("node")).agg(
        F.count("*").alias("n_projects"),
        F.count("spend").alias("n_priced"),
        sum_amounts("spend").alias("spend"),
    )
    measures = ["n_projects", "n_priced", "spend"]
    nodes = industries.selectExpr("industry_id AS node", "parent_id AS parent").join(
        direct_totals, "node", "left"
    )
    return hierarchy.roll_up(nodes.fillna(0, measures), measures).selectExpr(
        "node AS industry_id",
        "int(n_ancestors) AS n_ancestors",
        "int(n_descendants) AS n_descendants",
        "n_projects",
        "CAST(IF(n_priced > 0, spend, NULL) AS decimal(28,2)) AS total_spend",
    )


def firm_groups(firms: DataFrame, research: DataFrame) -> DataFrame:
    """Return each firm's ultimate owner, with the size and research spend of that owner's group.

    A firm whose ownership chain reaches a cycle is flagged `in_cycle` and has no group.
    """
    owners = hierarchy.find_roots(
        firms.selectExpr("firm_id AS node", "owner_id AS parent")
    )
    spend = research.groupBy(F.col("firm_id").alias("node")).agg(
        F.sum("spend").alias("spend")
    )
    members = (
        owners.where("top IS NOT NULL").join(spend, "node", "left").fillna(0, ["spend"])
    )
    grouped = with_group_totals(
        members.selectExpr("*", "1 AS n"),
        "top",
        "node",
        group_size="n",
        group_spend="spend",
    )
    return grouped.unionByName(
        owners.where("top IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "node AS firm_id",
        "top AS top_id",
        "int(hops) AS hops",
        "group_size",
        "CAST(group_spend AS decimal(28,2)) AS group_spend",
        "top IS NULL AS in_cycle",
    )


def impute_missing_spend(research: DataFrame) -> DataFrame:
    """Impute missing spend for staffed projects using a per-discipline linear regression of log spend on log staff."""
    staffed = research.where("staff > 0").withColumn(
        "discipline", label(F.col("discipline"))
    )
    coefficients = (
        staffed.where("spend > 0")
        .groupBy(F.col("discipline").alias("trained_on"))
        .agg(
            F.count("*").alias("n_train"),
            F.expr(
                "IF(min(staff) < max(staff), regr_slope(ln(spend), ln(staff)), NULL) AS slope"
            ),
            F.expr("regr_intercept(ln(spend), ln(staff)) AS intercept"),
        )
    )
    return (
        staffed.where("spend IS NULL")
        .join(
            prepare_for_skew_join(coefficients),
            F.expr("discipline <=> trained_on"),
            "left",
        )
        .selectExpr(
            "research_id",
            "discipline",
            "coalesce(n_train, 0) AS n_train",
            "exp(intercept + slope * ln(staff)) AS predicted_spend",
        )
    )
