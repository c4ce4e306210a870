"""Extract fields from fetched web pages and analyse their link graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions import markup, urls
from tarnhouse.functions.text import empty_as_null
from tarnhouse.operators.graph import compute_hop_distances
from tarnhouse.operators.groups import get_latest_per_key
from tarnhouse.operators.reshape import with_pushdown_barrier
from tarnhouse.session import materialize_as_table
from tarnhouse.subjects.fetches import ARRIVAL_ORDER_COLUMNS


def _filter_successful_responses(responses: DataFrame) -> DataFrame:
    return responses.where("http_status = 200 AND body IS NOT NULL")


def extract_latest_page_fields(responses: DataFrame) -> DataFrame:
    """Return the host, title and link counts of the latest page for each `object_key`.

    Pages are parsed before deduplication, so only the extracted fields are shuffled.
    """
    cleaned = with_pushdown_barrier(
        _filter_successful_responses(responses),
        "shown",
        markup.strip_comments_and_scripts(F.col("body")),
    )
    pages = with_pushdown_barrier(
        cleaned, "links", markup.links(F.col("shown"))
    ).withColumn("host", urls.host(F.col("url")))
    title = markup.collapse_whitespace(
        markup.decode_entities(markup.inner_html(F.col("shown"), "title"))
    )

    def is_external(link: Column) -> Column:
        return urls.is_http_url(link) & ~urls.host(link).eqNullSafe(F.col("host"))

    fields = pages.select(
        "object_key",
        *ARRIVAL_ORDER_COLUMNS,
        "url",
        "host",
        empty_as_null(title).alias("title"),
        F.size("links").alias("n_links"),
        F.size(F.array_distinct("links")).alias("n_distinct_links"),
        F.size(F.filter("links", is_external)).alias("n_external"),
    )
    return get_latest_per_key(fields, ["object_key"], ARRIVAL_ORDER_COLUMNS).drop(
        *ARRIVAL_ORDER_COLUMNS
    )


def _extract_link_edges(responses: DataFrame) -> DataFrame:
    """Return the distinct (`source`, `target`) edges of the link graph.

    Each page also gets a self-loop, so a single scan of the bodies yields both nodes and edges.
    """
    pages = _filter_successful_responses(responses).select(
        urls.strip_fragment(F.col("url")).alias("source"), "body"
    )
    source = F.col("source")
    raw_links = markup.links(markup.strip_comments_and_scripts(F.col("body")))
    targets = F.transform(
        raw_links, lambda link: urls.resolve_url(urls.strip_fragment(link), source)
    )
    return pages.select(
        source, F.explode(F.array_append(targets, source)).alias("target")
    ).distinct()


def get_unfetched_links(responses: DataFrame) -> DataFrame:
    """Return each linked HTTP(S) URL that was never requested, with its host and the number of pages linking to it."""
    url = F.col("url")
    inbound_counts = (
        _extract_link_edges(responses)
        .groupBy(F.col("target").alias("url"))
        .agg(F.count("*").alias("n_inbound"))
    )
    requested = responses.select(urls.strip_fragment(url).alias("url")).distinct()
    unfetched = inbound_counts.where(urls.is_http_url(url)).join(
        requested, "url", "left_anti"
    )
    return unfetched.select(url, urls.host(url).alias("host"), "n_inbound")


def compute_link_depths(responses: DataFrame) -> DataFrame:
    """Return each page's minimum hop distance from any home page (null if unreachable) and its in-degree."""
    links = materialize_as_table(_extract_link_edges(responses))
    pages = links.where("source = target").selectExpr("source AS node")
    edges = links.where("source <> target").join(
        pages.toDF("target"), "target", "left_semi"
    )

    depths = compute_hop_distances(edges, pages.where(urls.is_home_page(F.col("node"))))
    inbound_counts = edges.groupBy(F.col("target").alias("node")).count()
    return (
        pages.join(depths, "node", "left")
        .join(inbound_counts, "node", "left")
        .selectExpr("node AS url", "depth", "coalesce(count, 0) AS n_inbound")
    )
