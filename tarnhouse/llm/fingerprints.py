"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004).

The lexicon contains the terms that are neither common nor rare in the corpus. A signature is a hash of a text's
sorted distinct terms, restricted to the lexicon or to one of its random subsets. An edit changes only the signatures
of subsets containing the edited terms, so large subsets detect near-duplicates and small ones detect partial overlap.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.arrays import RaggedArray, mix
from tarnhouse.llm.counting import document_frequencies, hashes_to_slots
from tarnhouse.llm.tasks import apply_text_udf, broadcast_to_workers
from tarnhouse.llm.words import split_terms

# Each (n_buckets, n_subsets) pair hashes the lexicon into `n_buckets` buckets and uses the first `n_subsets` of them.
LEXICON_SUBSETS = ((4, 4), (16, 16), (64, 32), (256, 32), (1024, 32))

_LEXICON_BITS = 26
_MIN_RETAINED_FRACTION = 0.1


@dataclass(frozen=True)
class Lexicon:
    """A bitmap with one bit per slot of a hashed vocabulary. Takes 8 MiB regardless of corpus size."""

    bitmap: np.ndarray

    def holds(self, terms: np.ndarray) -> np.ndarray:
        slots = hashes_to_slots(terms, _LEXICON_BITS)
        return (self.bitmap[slots >> 6] >> (slots & 63)) & 1 == 1


def build_lexicon(
    docs: DataFrame,
    text: str = "text",
    min_idf: float = math.log(10),
    max_idf: float = math.log(50_000),
) -> Lexicon:
    """Build a lexicon of terms that occur in at least two documents and have an IDF in `[min_idf, max_idf]`.

    IDF is `ln(document count / document frequency)`.
    """
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    selected_terms = (
        document_frequencies(docs, text, _LEXICON_BITS)
        .where("count > 1")
        .where(idf.between(min_idf, max_idf))
    )
    bits = F.expr("bit_or(shiftleft(1L, int(key & 63))) AS bits")
    packed = (
        selected_terms.groupBy(F.shiftright("key", 6).alias("place"))
        .agg(bits)
        .toArrow()
    )
    bitmap = np.zeros(1 << (_LEXICON_BITS - 6), np.int64)
    bitmap[packed["place"].to_numpy()] = packed["bits"].to_numpy()
    return Lexicon(bitmap)


def with_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    text: str = "text",
    output: str = "fingerprint",
    subsets: Sequence[tuple[int, int]] = LEXICON_SUBSETS,
) -> DataFrame:
    """Add the fingerprint of each full text as an array of 64-bit signatures, without a shuffle.

    The first signature covers the full lexicon, followed by one for each subset that shares a term with the text. If
    fewer than 10% of a text's terms are in the lexicon, the first signature hashes all its terms instead, to avoid
    false matches on a few shared terms. Null and empty texts have the same fingerprint. All rows, including duplicates,
    and all columns are preserved, except that an existing `output` column is replaced. Empty input returns no rows.
    """
    get_lexicon = broadcast_to_workers(docs.sparkSession, lexicon)
    signatures = apply_text_udf(
        lambda texts: _fingerprints(texts, get_lexicon(), subsets),
        "array<bigint>",
        text,
    )
    return docs.withColumn(output, signatures)


def deduplication_key(fingerprint: Column) -> Column:
    """Return the full-lexicon signature, shared by texts that differ only in term order or in common or rare terms."""
    return fingerprint[0]


def likeness(first: Column, second: Column) -> Column:
    """Return the Dice coefficient of two fingerprints, or null if either is null."""
    return (
        2
        * F.array_size(F.array_intersect(first, second))
        / (F.array_size(first) + F.array_size(second))
    )


def _fingerprints(
    texts: pa.Array, lexicon: Lexicon, subsets: Sequence[tuple[int, int]]
) -> pa.Array:
    terms = split_terms(texts).hashes().distinct()
    lexicon_terms = terms.where(lexicon.holds(terms.values))
    keys = np.where(
        lexicon_terms.sizes >= _MIN_RETAINED_FRACTION * terms.sizes,
        _hash_term_sequences(lexicon_terms),
        _hash_term_sequences(terms),
    )
    hashes = [keys]
    sizes = [np.ones(len(texts))]
    text_ids = lexicon_terms.owners()
    for seed, (n_buckets, n_subsets) in enumerate(subsets):
        buckets = (mix(lexicon_terms.values + seed) % n_buckets).view(np.int64)
        selected = np.flatnonzero(buckets < n_subsets)
        # A stable sort preserves the (text, term) order within each subset.
        selected = selected[
            np.argsort(buckets[selected].astype(np.uint16), kind="stable")
        ]
        offsets = np.searchsorted(
            buckets[selected] * len(texts) + text_ids[selected],
            np.arange(n_subsets * len(texts) + 1),
        )
        subset_terms = RaggedArray(lexicon_terms.values[selected], offsets)
        hashes.extend(_hash_term_sequences(subset_terms).reshape(n_subsets, len(texts)))
        sizes.extend(subset_terms.sizes.reshape(n_subsets, len(texts)))
    signatures = mix(np.column_stack(hashes) + np.arange(len(hashes), dtype=np.uint64))
    signatures_by_text = RaggedArray(
        signatures.ravel(), np.arange(len(texts) + 1) * len(hashes)
    )
    return signatures_by_text.where(np.column_stack(sizes).ravel() > 0).to_arrow()


def _hash_term_sequences(terms: RaggedArray) -> np.ndarray:
    return mix(
        terms.with_values(mix(terms.values + terms.places().view(np.uint64))).sums()
    )
