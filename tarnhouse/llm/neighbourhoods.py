"""Candidate generation for the metric-space join: groups shingle sets into initial cells that cover every link.

Almost all document pairs share no shingles. For any small set of pivots, most of the corpus is therefore at distance
1 from all of them and lies on every Voronoi boundary, so nothing is pruned. Pivots only help among overlapping sets,
which this module finds by prefix filtering, with no false negatives.

Under a global shingle ordering, two linked sets must share several shingles in their prefixes (roughly the first
quarter of each set), called *probes*. A set that shares too few probes with the rest of the corpus has no links. Any
other set can skip its most frequent probes, up to one fewer than the overlap required for a match. For each remaining
probe, it is assigned to the cell of that probe's *leader*, a representative set containing the probe.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.llm.arrays import HashTable, RaggedArray, mix
from tarnhouse.llm.memory import releases_memory
from tarnhouse.llm.tasks import broadcast_to_workers, split_batches
from tarnhouse.session import materialize_as_table

# Shingles found in multiple sampled texts are ordered last. This affects performance only, not the result.
_SAMPLE_TEXTS, _MAX_COMMON = 2_000, 1 << 17
# Extend a set's minimum prefix by one probe per this many shingles.
_SHINGLES_PER_EXTRA_PROBE = 16

_PROFILE_SCHEMA = (
    "doc_id bigint, set_key bigint, set_check bigint, n_shingles bigint, n_needed bigint, "
    "rare_probes array<bigint>, common_leaders array<bigint>"
)


@releases_memory
def profile_sets(
    docs: DataFrame, sets_of: Callable[[pa.Array], RaggedArray], percent: int
) -> DataFrame:
    """Materialize a profile of each (`doc_id`, `text`) row, used to find its exact duplicates and candidate cells.

    `set_key` and `set_check` form a 128-bit hash of the shingle set. A matching set must share `n_needed` probes.
    Leaders of common probes come from the sample, so shingles of frequently repeated passages are never shuffled.
    """
    get_common_shingles = broadcast_to_workers(
        docs.sparkSession, _rank_common_shingles(docs, sets_of)
    )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_table, leaders = get_common_shingles()
        for batch in split_batches(batches):
            sets = sets_of(batch["text"])
            min_overlap = _min_overlap(sets.sizes, percent)
            n_probes = (
                sets.sizes - min_overlap + _min_probe_overlap(sets.sizes, percent)
            )
            ranks = rank_table.get(sets.values)
            rare_probes = _take_row_prefixes(sets.where(ranks < 0), n_probes)
            common_ranks = _take_row_prefixes(
                sets.with_values(ranks).where(ranks >= 0).distinct(),
                n_probes - rare_probes.sizes,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "set_key": _hash_sets(sets, 0),
                    "set_check": _hash_sets(sets, 1),
                    "n_shingles": sets.sizes,
                    "n_needed": _min_probe_overlap(min_overlap, percent),
                    "rare_probes": rare_probes.to_arrow(),
                    "common_leaders": common_ranks.with_values(
                        leaders[common_ranks.values]
                    ).to_arrow(),
                }
            )

    return materialize_as_table(docs.mapInArrow(profile_batches, _PROFILE_SCHEMA))


def assign_candidate_cells(profiles: DataFrame) -> DataFrame:
    """Return the sorted `cells` of each `set_key` that may have a link. Linked sets always share at least one cell."""
    probe_window = Window.partitionBy("probe")
    shared_rare_probes = (
        profiles.select("set_key", F.explode("rare_probes").alias("probe"))
        .select(
            "*",
            F.count("*").over(probe_window).alias("n_holders"),
            F.min("set_key").over(probe_window).alias("leader"),
            F.max("set_key").over(probe_window).alias("last"),
        )
        .where("leader <> last")
        .select("set_key", F.struct("n_holders", "probe", "leader").alias("shared"))
    )
    leaders_by_set = (
        profiles.select("set_key", "n_needed", "common_leaders")
        .unionByName(shared_rare_probes, allowMissingColumns=True)
        .groupBy("set_key")
        .agg(
            F.min("n_needed").alias("n_needed"),
            F.expr(
                "concat(sort_array(collect_set(shared)).leader, flatten(collect_set(common_leaders))) AS leaders"
            ),
        )
    )
    return leaders_by_set.where("n_needed BETWEEN 1 AND size(leaders)").selectExpr(
        "set_key",
        "sort_array(array_distinct(slice(leaders, 1, int(size(leaders) - n_needed + 1)))) AS cells",
    )


def _rank_common_shingles(
    docs: DataFrame, sets_of: Callable[[pa.Array], RaggedArray]
) -> tuple[HashTable, np.ndarray]:
    """Rank a sample's most frequent shingles, rarest first. Return the rank lookup and the leaders indexed by rank."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = sets_of(batch["text"])
            set_keys = np.repeat(_hash_sets(sets, 0), sets.sizes)
            yield pa.record_batch(
                {"shingle": sets.values.view(np.int64), "set_key": set_keys}
            )

    sample = docs.select("text").sample(
        min(1.0, _SAMPLE_TEXTS / max(docs.count(), 1)), seed=0
    )
    by_shingle = sample.mapInArrow(
        explode_shingles, "shingle bigint, set_key bigint"
    ).groupBy("shingle")
    recurring = by_shingle.agg(
        F.count("*").alias("count"), F.min("set_key").alias("leader")
    ).where("count > 1")
    common = recurring.orderBy(F.desc("count"), "shingle").limit(_MAX_COMMON).toArrow()
    rank_table = HashTable(4 * len(common))
    rank_table.put(
        common["shingle"].to_numpy().view(np.uint64), np.arange(len(common))[::-1]
    )
    return rank_table, common["leader"].to_numpy()[::-1]


def _min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the shingle overlap required for a match at each set size, which is also a matching set's minimum size."""
    return -(-sizes * percent // 100)


def _min_probe_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return, for each set size, the minimum number of a set's probes that any matching set must contain."""
    return np.minimum(
        _min_overlap(sizes, percent), 1 + sizes // _SHINGLES_PER_EXTRA_PROBE
    )


def _take_row_prefixes(rows: RaggedArray, counts: np.ndarray) -> RaggedArray:
    return rows.where(rows.places() < np.repeat(counts, rows.sizes))


def _hash_sets(sets: RaggedArray, seed: int) -> np.ndarray:
    return sets.with_values(mix(sets.values + seed)).sums().view(np.int64)
