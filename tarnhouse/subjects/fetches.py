"""Fetch health metrics computed from HTTP response logs. Only status 200 counts as a success."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions import times, urls
from tarnhouse.operators.ordered import find_consecutive_runs
from tarnhouse.session import materialize_with_count
from tarnhouse.sources.web import RETRYABLE_STATUS_CODES

ARRIVAL_ORDER_COLUMNS = ("fetched_at", "response_id")


def summarize_by_url(responses_df: DataFrame) -> DataFrame:
    """Return response counts, last status, last success time and longest failure run per `source` and `url`."""
    key_columns = ["source", "url"]
    attempts_df = responses_df.select(
        *key_columns, *ARRIVAL_ORDER_COLUMNS, "http_status"
    ).distinct()
    attempts_df, n_attempts = materialize_with_count(
        attempts_df.withColumn("is_good", F.expr("http_status <=> 200"))
    )
    totals_df = attempts_df.groupBy(*key_columns).agg(
        F.count("*").alias("n_responses"),
        F.count_if("is_good").alias("n_good"),
        F.expr("count_if(http_status IS NULL) AS n_no_answer"),
        F.max_by("http_status", F.struct(*ARRIVAL_ORDER_COLUMNS)).alias("last_status"),
        _last_success_at(),
    )
    failure_runs_df = (
        find_consecutive_runs(
            attempts_df,
            key_columns,
            ARRIVAL_ORDER_COLUMNS,
            ["is_good"],
            n_rows=n_attempts,
        )
        .groupBy(*key_columns)
        .agg(F.expr("max(IF(is_good, 0, length)) AS longest_failure_run"))
    )
    return totals_df.join(failure_runs_df, key_columns)


def find_retryable_requests(responses_df: DataFrame) -> DataFrame:
    """Return each `source` and `object_key` whose latest fetch got no response or a transient error.

    `last_good_at` is when the landed object was last fetched successfully, or null if it never was.
    """
    last_attempt = F.max_by(
        F.struct("url", "http_status", "fetched_at"), F.struct(*ARRIVAL_ORDER_COLUMNS)
    ).alias("last")
    status = F.col("last.http_status")
    return (
        responses_df.groupBy("source", "object_key")
        .agg(last_attempt, _last_success_at())
        .where(status.isNull() | status.isin(*sorted(RETRYABLE_STATUS_CODES)))
        .select("source", "object_key", "last.*", "last_good_at")
        .withColumnsRenamed({"http_status": "last_status", "fetched_at": "failed_at"})
    )


def _last_success_at() -> Column:
    return F.expr("max(fetched_at) FILTER (WHERE http_status = 200) AS last_good_at")


def extract_health_facts(responses_df: DataFrame) -> DataFrame:
    """Project each response to the columns needed for hourly health metrics, dropping the body."""
    return responses_df.select(
        "response_id",
        urls.host(F.col("url")).alias("host"),
        times.start_of_hour(F.col("fetched_at")).alias("hour_start"),
        "http_status",
        F.expr(
            "IF(http_status = 200, coalesce(octet_length(body), 0), 0) AS good_bytes"
        ),
    )


def aggregate_hourly_health(facts_df: DataFrame) -> DataFrame:
    """Count attempts, successes, unanswered requests and successfully fetched bytes per host and hour."""
    return facts_df.groupBy("host", "hour_start").agg(
        F.count("*").alias("n_responses"),
        F.expr("count_if(http_status = 200) AS n_good"),
        F.expr("count_if(http_status IS NULL) AS n_no_answer"),
        F.sum("good_bytes").alias("good_bytes"),
    )
