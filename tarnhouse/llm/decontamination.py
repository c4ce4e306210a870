"""Finding benchmark items inside documents by SimHash.

Windows of about an item's size slide over every word of a document, and each gets a 64-bit SimHash (Charikar,
2002) of its weighted words. A multi-index (Norouzi, Punjani and Fleet, 2012) returns every item fingerprint within
a Hamming radius. Each such candidate is then verified on the exact shingles.

Window sizes form a ladder, so that their number grows with the logarithm of the longest item. An item takes the
largest size that fits in it, at least four fifths of its words, and is indexed by such windows at both its ends.
A copy that differs only in case, spacing or punctuation has distance 0 and is therefore always found.

An edit can move a fingerprint beyond any useful radius, so an item is also indexed by short anchors: shingles of
more weight than a leak may lack. Every leak holds some of those, and so none is missed, whatever the radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.arrays import HashTable, Ragged, bounds_of, ranges
from tarnhouse.llm.counting import document_frequencies, slots_of
from tarnhouse.llm.memory import releases_memory
from tarnhouse.llm.tasks import per_text, share, text_of
from tarnhouse.llm.words import shingles, split_terms
from tarnhouse.session import materialize_as_table

_LEAKS = "array<struct<item_id: bigint, first_word: bigint, similarity: double>>"
_LEAKS_IN_ARROW = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "first_word": pa.int64(), "similarity": pa.float64()}
    )
)

_WEIGHT_BITS, _MAX_WEIGHT = 20, 8
_N_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
# The votes of a window must fit in 16 bits. A longer item is covered by several windows of this size.
_MAX_WINDOW = 2_048
# Votes are summed over so few words at a time that they stay in the processor's cache.
_CHUNK_WORDS = 4_096
# What an item's index entries are charged against `bytes_per_pass`, besides its text.
_ITEM_BYTES = 256

# For each weight and hash byte, its eight votes: the weight added to or taken from a neutral `_MAX_WEIGHT`.
_SIGNS = (
    2 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(int) - 1
)
_VOTES = np.concatenate(
    [_MAX_WEIGHT + weight * _SIGNS for weight in range(_MAX_WEIGHT + 1)]
).astype(np.uint16)


@dataclass(frozen=True)
class LeakRule:
    """A window of an item's length leaks it if it holds `similarity` of the item's shingle weight.

    Texts within `radius` bits of an item are verified, as are those that hold its short anchors.
    """

    radius: int = 11
    shingle_words: int = 5
    similarity: float = 0.8


@releases_memory
def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    text: str = "text",
    output: str = "leaks",
    bytes_per_pass: int = 4 << 20,
) -> DataFrame:
    """Add the list of the `items` (`item_id`, `text`) that each whole text holds, without shuffling documents.

    An entry has `item_id`, and the `first_word` (from 0) and `similarity` of the item's best window, the earliest
    of equals. Words weigh by their inverse document frequency among the items, and a shingle weighs as its words.
    Items are broadcast in blocks of about `bytes_per_pass`, and each block takes a pass over the documents.

    A null or empty text has an empty list, and an item without words matches nothing. Repeated items count once, and
    a null `item_id` is reported as null. Every document row is kept, and every column but one named `output`. An
    empty table gives no rows.
    """
    items = items.select(
        F.col("item_id").cast("bigint").alias("item_id"), text_of("text")
    ).distinct()
    n_items, n_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length("text") + _ITEM_BYTES)
    ).first()
    weights = _word_weights(items, n_items)
    n_passes = max(1, math.ceil((n_bytes or 0) / bytes_per_pass))

    def leaks_of_block(number: int) -> Column:
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == number
        ).toArrow()
        shared = share(docs.sparkSession, _Benchmark(block, weights, rule))
        return per_text(lambda texts: shared().leaks(texts), _LEAKS, text)

    found = docs.withColumn(output, leaks_of_block(0))
    for number in range(1, n_passes):
        found = materialize_as_table(found).withColumn(
            output, F.concat(output, leaks_of_block(number))
        )
    return found.withColumn(output, F.sort_array(output))


class HammingIndex:
    """Finds all stored fingerprints within `radius` bits of a query.

    Two fingerprints that close differ by at most a quarter of the radius in one of their four blocks. Each block's
    table lists a fingerprint under every value that near its own, so a query takes one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        flips = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _N_BLOCKS
        )
        for block in _blocks(fingerprints):
            near = (block[:, None] ^ flips).ravel()
            sizes = np.bincount(near, minlength=_BLOCK_VALUES)
            listed = (np.argsort(near) // len(flips)).astype(np.int32)
            self._tables.append(
                (sizes > 0, Ragged(listed, bounds_of(sizes).astype(np.int32)))
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of the positions of a query and of a stored fingerprint."""
        pairs = set()
        for block, (is_listed, table) in zip(_blocks(queries), self._tables):
            asking = np.flatnonzero(is_listed[block])
            listed = table.take(block[asking])
            asking = np.repeat(asking, listed.sizes)
            is_near = (
                np.bitwise_count(queries[asking] ^ self._fingerprints[listed.values])
                <= self._radius
            )
            pairs.update(zip(asking[is_near].tolist(), listed.values[is_near].tolist()))
        return pairs


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return (
        fingerprints.view(np.uint16)
        .reshape(-1, _N_BLOCKS)
        .T.astype(np.int64, order="C")
    )


def running_votes(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Row `i` has the votes of the first `i` words on each of 64 bits, four bits to an integer.

    A sum may carry into its neighbour, but the carries cancel in the difference of two rows.
    """
    rows = (
        words.view(np.uint8).reshape(-1, 8) + (weights.astype(np.int64) << 8)[:, None]
    )
    sums = np.zeros((len(words) + 1, 16), np.uint64)
    np.cumsum(
        _VOTES.take(rows, axis=0).reshape(-1, 64).view(np.uint64), axis=0, out=sums[1:]
    )
    return sums


def window_fingerprints(votes: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of every `size` consecutive words, from their `running_votes`."""
    return np.packbits(
        (votes[size:] - votes[:-size]).view(np.uint16) > _MAX_WEIGHT * size
    ).view(np.uint64)


class _ShortAnchors:
    """Finds every text that holds `similarity` of an item's shingle weight, and few others.

    An item is listed under the shingles that the fewest items share, up to twice the weight that a leak may lack.
    A text that lacks more than is allowed among these alone cannot leak the item.
    """

    def __init__(
        self, shingled: list[tuple[np.ndarray, np.ndarray]], similarity: float
    ):
        keys, weights = map(np.concatenate, zip(*shingled))
        weights = Ragged(weights, bounds_of([len(own) for own, _ in shingled]))
        items = weights.owners()
        may_lack = np.ceil((1 - similarity) * weights.sums())
        _, numbers, n_sharing = np.unique(keys, return_inverse=True, return_counts=True)
        order = np.lexsort((-weights.values, n_sharing[numbers], items))
        running = bounds_of(weights.values[order])
        chosen = order[
            running[:-1] - running[weights.bounds[items]] <= 2 * may_lack[items]
        ]
        chosen = chosen[np.argsort(keys[chosen])]

        listed, sizes = np.unique(keys[chosen], return_counts=True)
        # Nearly every lookup is a miss, and in a sparse table a miss ends at its first slot.
        self._numbers = HashTable(max(len(listed), 1 << 16))
        self._numbers.put(listed, np.arange(len(listed)))
        self._entries = Ragged(
            np.column_stack([items[chosen], weights.values[chosen]]), bounds_of(sizes)
        )
        self._needed = (
            np.bincount(items[chosen], weights.values[chosen], len(shingled)) - may_lack
        )

    def search(self, texts: Ragged) -> Iterator[tuple[int, int]]:
        """Pairs of the positions of a text, given as its shingles, and of an item."""
        numbers = self._numbers.get(texts.values)
        hits = texts.with_values(numbers).where(numbers >= 0)
        for text in np.flatnonzero(hits.sizes).tolist():
            owners, weights = self._entries.take(np.unique(hits[text])).values.T
            items, places = np.unique(owners, return_inverse=True)
            for item in items[
                np.bincount(places, weights) >= self._needed[items]
            ].tolist():
                yield text, item


class _Benchmark:
    """A block of items, indexed by the fingerprints of their anchors: the windows that cover each item."""

    def __init__(self, items: pa.Table, weights: np.ndarray, rule: LeakRule):
        self._weights, self._rule = weights, rule
        self._ids = items["item_id"].to_pylist()
        self._words = split_terms(items["text"].combine_chunks()).hashes()
        self._anchors, fingerprints = {}, {}
        for item in np.flatnonzero(self._words.sizes).tolist():
            words = self._words[item]
            size = _window_size(len(words))
            for offset in [*range(0, len(words) - size, size), len(words) - size]:
                self._anchors.setdefault(size, []).append(item)
                fingerprints.setdefault(size, []).append(
                    window_fingerprints(self._votes(words[offset:][:size]), size)
                )
        self._indexes = {
            size: HammingIndex(np.concatenate(own), rule.radius)
            for size, own in fingerprints.items()
        }
        shingled = [
            self._weighted_shingles(self._words[item])
            for item in range(len(self._words))
        ]
        self._short_anchors = (
            _ShortAnchors(shingled, rule.similarity) if shingled else None
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = split_terms(texts).hashes()
        pairs = set(self._candidates(words))
        candidates = {}
        if self._short_anchors:
            pairs.update(
                self._short_anchors.search(shingles(words, self._rule.shingle_words))
            )
        for text, item in pairs:
            candidates.setdefault((text, self._width(self._words[item])), []).append(
                item
            )
        leaks = [[] for _ in range(len(texts))]
        for (text, width), items in candidates.items():
            held = _shingles_of(words[text], width)
            places = np.argsort(held, kind="stable")
            held = held[places]
            for item in items:
                start, similarity = self._best_window(held, places, self._words[item])
                if similarity >= self._rule.similarity:
                    leaks[text].append((self._ids[item], start, similarity))
        return pa.array(leaks, _LEAKS_IN_ARROW)

    def _candidates(self, words: Ragged) -> Iterator[tuple[int, int]]:
        """A text and an item, for each window of the text near one of the item's anchors."""
        largest = max(self._indexes, default=0)
        # Words without a vote on both sides of a text let windows overhang it, as an item does that it cuts short.
        margin = math.ceil(largest * (1 - self._rule.similarity))
        edges = np.repeat(np.append(words.bounds[:-1], words.bounds[1:]), margin)
        padded = np.insert(words.values, edges, 0)
        bounds = bounds_of(words.sizes + 2 * margin)
        for first in range(0, len(padded), _CHUNK_WORDS):
            votes = self._votes(padded[first : first + _CHUNK_WORDS + largest])
            for size, index in self._indexes.items():
                for window, anchor in index.search(
                    window_fingerprints(votes[: _CHUNK_WORDS + size], size)
                ):
                    text = int(bounds.searchsorted(first + window, "right")) - 1
                    if first + window + size <= bounds[text + 1]:
                        yield text, self._anchors[size][anchor]

    def _best_window(
        self, held: np.ndarray, places: np.ndarray, item: np.ndarray
    ) -> tuple[int, float]:
        """Of all item-sized windows, the start of the one with most of the item's shingle weight, and that share.

        The text is given as its sorted shingles and their places.
        """
        wanted, weights = self._weighted_shingles(item)
        firsts = held.searchsorted(wanted)
        counts = held.searchsorted(wanted, "right") - firsts
        found = places[ranges(firsts, counts)]
        gains = np.repeat(weights, counts)
        # An occurrence counts for the windows that hold it and no earlier one of the same shingle.
        past_earlier = np.where(ranges(0, counts) > 0, np.roll(found, 1) + 1, 0)
        enters = np.maximum(found + self._width(item) - len(item), past_earlier)
        starts, steps = np.unique(
            np.concatenate([[0], enters, found + 1]), return_inverse=True
        )
        totals = np.bincount(steps, np.concatenate([[0], gains, -gains])).cumsum()
        return int(starts[totals.argmax()]), float(totals.max() / weights.sum())

    def _weighted_shingles(self, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """An item's distinct shingles and their weights."""
        width = self._width(item)
        distinct, places = np.unique(_shingles_of(item, width), return_index=True)
        running = bounds_of(self._weights[slots_of(item, _WEIGHT_BITS)])
        return distinct, running[places + width] - running[places]

    def _width(self, item: np.ndarray) -> int:
        return min(self._rule.shingle_words, max(len(item), 1))

    def _votes(self, words: np.ndarray) -> np.ndarray:
        return running_votes(
            words, self._weights[slots_of(words, _WEIGHT_BITS)] * (words != 0)
        )


def _shingles_of(words: np.ndarray, width: int) -> np.ndarray:
    return shingles(Ragged(words, np.array([0, len(words)])), width).values


def _window_size(n_words: int) -> int:
    """The largest size on the ladder that fits in an item. Each is a quarter above the one before."""
    size = 1
    while (larger := size + size // 4 + 1) <= min(n_words, _MAX_WINDOW):
        size = larger
    return size


def _word_weights(items: DataFrame, n_items: int) -> np.ndarray:
    """By hashed word, its inverse document frequency on a scale from 1, in all items, to `_MAX_WEIGHT`."""
    frequencies = document_frequencies(items, "text", _WEIGHT_BITS).toArrow()
    rarity = 1 - np.log(frequencies["count"].to_numpy()) / math.log(n_items + 2)
    weights = np.full(1 << _WEIGHT_BITS, _MAX_WEIGHT, np.uint8)
    weights[frequencies["key"].to_numpy()] = np.round(1 + (_MAX_WEIGHT - 1) * rarity)
    return weights
