"""Exact Jaccard similarity self-join on word shingles, and deduplication by connected component.

Documents with identical shingle sets are collapsed into one node. `neighbourhoods` assigns the initial cells,
`metric_join` partitions them around pivots and finds the links, and `components` computes the connected components.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.arrays import RaggedArray
from tarnhouse.llm.components import find_component_roots
from tarnhouse.llm.metric_join import join_cells
from tarnhouse.llm.neighbourhoods import assign_candidate_cells, profile_sets
from tarnhouse.llm.tasks import sanitize_text
from tarnhouse.llm.words import FOLD_ASCII_CASE, hash_shingles, split_words
from tarnhouse.session import materialize_as_table, materialize_with_metrics

_SET_KEY_COLUMNS = ["set_key", "set_check"]

# Broadcast up to this many ids to filter documents without a shuffle. Above that, fall back to a shuffle join on id.
_MAX_BROADCAST_IDS = 2_000_000


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    task_shingles: int = 2_000_000,
) -> DataFrame:
    """Cluster documents by Jaccard similarity, returning `doc_id`, `n_shingles`, `component_id` and `n_links` per row.

    The full `text` is split on ASCII whitespace, with A to Z lowercased. Its shingle set contains its distinct n-grams
    of `shingle_words` words, or a single shingle of all its words if it is shorter. Two documents are linked if their
    Jaccard similarity is at least `percent`%. `component_id` is the smallest `doc_id` in the connected component, and
    `n_links` counts the other rows linked to the document. Each task compares about `task_shingles` shingles at a time.

    Null or blank texts have no links. Rows with a null id have no links and a null component. Duplicate rows are
    treated as exact copies of each other. Each id should identify a single text; different texts with the same id may
    receive each other's links. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100.")

    def build_shingle_sets(texts: pa.Array) -> RaggedArray:
        return hash_shingles(
            split_words(texts, FOLD_ASCII_CASE).hashes(), shingle_words
        ).distinct()

    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text("text")
    )
    profiles = profile_sets(docs, build_shingle_sets, percent)
    can_link = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    linkable = profiles.where(can_link)

    # Most sets have no exact duplicate and no candidate cell, and are filtered out here.
    sets = linkable.groupBy(*_SET_KEY_COLUMNS, "n_shingles").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    sets = sets.join(assign_candidate_cells(linkable), "set_key", "left").where(
        "copies > 1 OR cells IS NOT NULL"
    )
    sets, metrics = materialize_with_metrics(
        sets, materialize_as_table, n_in_cells=F.count("cells")
    )

    candidates = sets.where("cells IS NOT NULL")
    texts = _filter_by_ids(
        docs,
        candidates.selectExpr("node AS doc_id"),
        metrics["n_in_cells"],
        "left_semi",
    ).distinct()
    members = candidates.join(texts.toDF("node", "text"), "node").selectExpr(
        "*", "posexplode(cells) AS (place, cell)"
    )
    # `claims` lists a set's earlier cells, so that each pair is compared only in the first cell it shares.
    members = members.withColumn("claims", F.expr("slice(cells, 1, place)"))
    linked_nodes = materialize_as_table(
        join_cells(members, build_shingle_sets, percent, task_shingles)
    )

    set_components = (
        sets.join(find_component_roots(linked_nodes), "node", "left")
        .join(
            linked_nodes.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .selectExpr(
            *_SET_KEY_COLUMNS,
            "coalesce(root, node) AS root",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
        )
    )
    return profiles.join(set_components, _SET_KEY_COLUMNS, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce(F.when(can_link, F.col("root")), "doc_id").alias("component_id"),
        F.coalesce(F.when(can_link, F.col("n_links")), F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per component (see `jaccard_components`).

    All columns are preserved. Rows with a null id and documents without words are retained.
    """
    components = jaccard_components(docs, shingle_words, percent).where(
        "doc_id IS NOT NULL"
    )
    id_stats = components.groupBy("doc_id").agg(
        *map(F.expr, ("max(component_id) < doc_id AS goes", "count(*) n_rows"))
    )
    duplicate_ids, metrics = materialize_with_metrics(
        id_stats.where("goes OR n_rows > 1"),
        materialize_as_table,
        n_ids=F.count("*"),
        n_going=F.count_if("goes"),
    )
    unique_docs = _filter_by_ids(docs, duplicate_ids, metrics["n_ids"], "left_anti")
    if n_repeated := metrics["n_ids"] - metrics["n_going"]:
        return unique_docs.union(
            _filter_by_ids(
                docs, duplicate_ids.where("NOT goes"), n_repeated, "left_semi"
            ).dropDuplicates(["doc_id"])
        )
    return unique_docs


def _filter_by_ids(docs: DataFrame, ids: DataFrame, n_ids: int, how: str) -> DataFrame:
    ids = ids.select(F.col("doc_id").alias("picked_id"))
    return docs.join(
        F.broadcast(ids) if n_ids <= _MAX_BROADCAST_IDS else ids,
        docs.doc_id == ids.picked_id,
        how,
    )
