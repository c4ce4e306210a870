"""Point-in-time matching of captures against a URL blocklist, using only built-in Spark functions.

The blocklist is a log of timestamped entries that each block, allow or remove a pattern. A pattern is a host, which
also matches its subdomains, optionally followed by a path, which also matches its subpaths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.text import empty_as_null
from tarnhouse.llm.tasks import unique_column_name
from tarnhouse.operators.groups import prepare_for_skew_join
from tarnhouse.operators.ordered import asof_join, find_consecutive_runs
from tarnhouse.session import materialize_as_table, materialize_with_metrics

# In ascending precedence, which breaks ties between entries with the same pattern and timestamp.
ACTIONS = ["remove", "allow", "block"]

_URL_PATTERN = r"\A\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+(\[[^\]/?#]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#]*+)"
_LISTING_COLUMNS = ("pattern", "action", "category", "valid_from", "valid_to")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build each pattern's validity intervals from entries with `pattern`, `action`, `category` and `dated_at`.

    Returns the normalised `pattern`, `action`, `category`, `valid_from` and `valid_to` (exclusive, null for an open
    interval). Consecutive identical entries are merged into one interval. Entries without a host, timestamp or
    known action are ignored. Skewed patterns are sorted in slices rather than in a single task.
    """
    action = F.lower(F.trim("action"))
    entry = F.struct(
        F.array_position(F.lit(ACTIONS), action).alias("rank"),
        action.alias("action"),
        "category",
    )
    changes = (
        entries.select(
            F.concat(*_parse_host_and_path("pattern")).alias("pattern"),
            "dated_at",
            entry.alias("entry"),
        )
        .where("pattern IS NOT NULL AND dated_at IS NOT NULL AND entry.rank > 0")
        .groupBy("pattern", "dated_at")
        .agg(F.max("entry").alias("entry"))
        .select("pattern", "dated_at", "entry.action", "entry.category")
    )
    changes, metrics = materialize_with_metrics(
        changes, materialize_as_table, n_rows=F.count("*")
    )
    runs = find_consecutive_runs(
        changes,
        ["pattern"],
        ["dated_at"],
        ["action", "category"],
        n_rows=metrics["n_rows"],
    )
    return runs.where("action <> 'remove'").selectExpr(
        "pattern",
        "action",
        "category",
        "start.dated_at AS valid_from",
        "next_start.dated_at AS valid_to",
    )


def with_listings(
    captures: DataFrame,
    intervals: DataFrame,
    url: str = "url",
    time: str = "fetched_at",
) -> DataFrame:
    """Add `listing`, each capture's matching interval from `build_validity_intervals`, and `is_blocked`.

    The most specific pattern in effect at capture time applies: longest host first, then longest path. URLs are
    compared in lower case, ignoring scheme, user, port, query and fragment. Unmatched captures, and those with a
    null URL or time, get a null listing and are not blocked. All rows, including duplicates, and all columns are
    preserved, except that existing `listing` and `is_blocked` columns are overwritten.

    An as-of join avoids row explosion for hot hosts whose listing changes often. An empty blocklist blocks nothing,
    and empty `captures` returns no rows.
    """
    listed_host = F.substring_index("pattern", "/", 1)
    intervals, max_depths = materialize_with_metrics(
        intervals.select(*_LISTING_COLUMNS),
        materialize_as_table,
        n_labels=F.max(F.size(F.split(listed_host, r"\."))),
        n_paths=F.max(F.size(F.split("pattern", "/"))),
    )
    lookup_keys = (
        captures.select(F.col(url).alias("url"), F.col(time).alias("time"))
        .dropna()
        .distinct()
    )
    candidates = _with_candidate_patterns(
        lookup_keys, max_depths["n_labels"] or 1, max_depths["n_paths"] or 1
    )
    listings = intervals.select(
        "pattern",
        F.col("valid_from").alias("time"),
        F.struct(*_LISTING_COLUMNS).alias("listing"),
    )
    listed_patterns = prepare_for_skew_join(intervals.select("pattern").distinct())
    matches = (
        asof_join(
            candidates.join(listed_patterns, "pattern", "left_semi"),
            listings,
            ["pattern"],
            "time",
        )
        .where(
            "listing IS NOT NULL AND (listing.valid_to IS NULL OR time < listing.valid_to)"
        )
        .groupBy("url", "time")
        .agg(F.max_by("listing", F.struct(F.length(listed_host), F.length("pattern"))))
    )

    url_key = unique_column_name(captures, "asked_url")
    time_key = unique_column_name(captures, "asked_time")
    join_condition = (F.col(url) == F.col(url_key)) & (F.col(time) == F.col(time_key))
    joined = captures.drop("listing").join(
        prepare_for_skew_join(matches.toDF(url_key, time_key, "listing")),
        join_condition,
        "left",
    )
    return joined.drop(url_key, time_key).withColumn(
        "is_blocked", F.expr("listing.action <=> 'block'")
    )


def _parse_host_and_path(url_col: str) -> tuple[Column, Column]:
    """Extract the host (null if missing) and the path without trailing slashes."""
    host, path = (
        F.regexp_extract(F.lower(url_col), _URL_PATTERN, group) for group in (1, 2)
    )
    return empty_as_null(F.btrim(host, F.lit("*."))), F.rtrim(path, F.lit("/ \t\r\n"))


def _with_candidate_patterns(df: DataFrame, n_labels: int, n_paths: int) -> DataFrame:
    """Explode each `url` into every `pattern` that could match it, bounded by the blocklist's maximum depth."""
    host, path = _parse_host_and_path("url")
    hosts = f"transform(sequence(1, size(split(host, '[.]', {n_labels}))), n -> substring_index(host, '.', -n))"
    paths = f"transform(sequence(1, size(split(path, '/', {n_paths}))), n -> substring_index(path, '/', n))"
    return (
        df.select("*", host.alias("host"), path.alias("path"))
        .selectExpr("*", f"explode({hosts}) AS covering_host")
        .selectExpr("*", f"explode({paths}) AS covering_path")
        .select(
            *df.columns, F.concat("covering_host", "covering_path").alias("pattern")
        )
    )
