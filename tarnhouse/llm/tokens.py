"""Compute token counts and token ids with a two-tier, map-side lookup.

Texts are split at the tokenizer's own pre-token boundaries. Each span is looked up first in a broadcast table of
frequent spans, then in a per-worker cache. Only spans missing from both are sent to the tokenizer. Pre-tokens are
never shuffled, and the contents of the tables affect performance but never the result.
A span containing several of the tokenizer's pre-tokens, such as `isn't`, is looked up as a single key.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tarnhouse.llm.arrays import HashTable, RaggedArray, sizes_to_offsets, concat_ranges
from tarnhouse.llm.tasks import apply_text_udf, broadcast_to_workers, sanitize_text
from tarnhouse.llm.words import WordSpans, split_at_lone_spaces, split_pre_tokens

Encode = Callable[[list[str]], list[list[int]]]
Split = Callable[[pa.Array], WordSpans]

# Splitters for, in order, tokenizers that drop whitespace, that include a word's leading space in its token
# (byte-level BPE), and that prepend their own marker to every input (SentencePiece).
_SPLITTERS = (
    split_pre_tokens,
    partial(split_at_lone_spaces, keep_space=True),
    partial(split_at_lone_spaces, keep_space=False),
)

# Maximum number of texts, and bytes per text, sampled to build the table of frequent pre-tokens.
_SAMPLE_TEXTS, _SAMPLE_TEXT_BYTES = 2_000, 8_192

# Probe text used to detect which splitter leaves a tokenizer's output unchanged.
_PROBE_TEXT = "It's  a test, isn't it?\n\nYes:\t42.5 cafés; (more) of the same! "

# A table entry packs a pre-token's id count into this many low bits and its pool offset into the high bits.
_LENGTH_BITS = 32
_LENGTH_MASK = (1 << _LENGTH_BITS) - 1
_CACHED_IDS_PER_ENTRY = 8
# Tokenizer output is many times larger than its ids, and a process retains the memory used by its largest call.
_PIECES_PER_CALL = 1_024


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `directory` (default: the TOKENIZER_DIR environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


class TokenLookup:
    """Caching tokenizer that reproduces `encode` on full texts by looking up the spans produced by `split`."""

    def __init__(
        self,
        encode: Encode,
        split: Split,
        sample: pa.Array,
        table_size: int,
        cache_size: int,
    ):
        self._ids_of = encode
        self._split = split
        self._cache_size = cache_size
        self._pool = np.zeros(0, np.uint32)
        self._pool_size = 0

        spans = self._split(sample)
        keys, first_idx, counts = np.unique(
            spans.hashes().values, return_index=True, return_counts=True
        )
        frequent_idx = np.argsort(-counts, kind="stable")[
            : min(table_size, np.count_nonzero(counts > 1))
        ]
        self._frequent = HashTable(2 * len(frequent_idx))
        self._frequent.put(
            keys[frequent_idx], self._encode(spans.strings(first_idx[frequent_idx]))
        )
        self._n_frequent_ids = self._pool_size
        self._cache = HashTable(0)

    def counts(self, texts: pa.Array) -> np.ndarray:
        entries = self._look_up(texts)
        return entries.with_values(entries.values & _LENGTH_MASK).sums()

    def ids(self, texts: pa.Array) -> RaggedArray:
        entries = self._look_up(texts)
        lengths = entries.values & _LENGTH_MASK
        return RaggedArray(
            self._pool[concat_ranges(entries.values >> _LENGTH_BITS, lengths)],
            sizes_to_offsets(lengths)[entries.bounds],
        )

    def _look_up(self, texts: pa.Array) -> RaggedArray:
        spans = self._split(texts)
        keys = spans.hashes()
        entries = self._frequent.get(keys.values)
        miss_idx = np.flatnonzero(entries < 0)
        rare_keys, first_idx, inverse_idx = np.unique(
            keys.values[miss_idx], return_index=True, return_inverse=True
        )

        self._make_room(len(rare_keys))
        cache_entries = self._cache.get(rare_keys)
        is_cache_miss = cache_entries < 0
        cache_entries[is_cache_miss] = self._encode(
            spans.strings(miss_idx[first_idx[is_cache_miss]])
        )
        self._cache.put(rare_keys[is_cache_miss], cache_entries[is_cache_miss])
        entries[miss_idx] = cache_entries[inverse_idx]
        return keys.with_values(entries)

    def _make_room(self, n_entries: int) -> None:
        """Reset the cache if it holds too many token ids or adding `n_entries` would exceed its capacity."""
        exceeds_id_limit = (
            self._pool_size - self._n_frequent_ids
            > _CACHED_IDS_PER_ENTRY * self._cache_size
        )
        if exceeds_id_limit or self._cache.size + n_entries > self._cache.capacity:
            self._cache, self._pool_size = (
                HashTable(max(self._cache_size, n_entries)),
                self._n_frequent_ids,
            )

    def _encode(self, spans: list[str]) -> np.ndarray:
        """Tokenize the spans, append their ids to the pool and return their table entries."""
        encoded = [
            ids
            for batch in batched(spans, _PIECES_PER_CALL)
            for ids in self._ids_of(list(batch))
        ]
        offsets = self._pool_size + sizes_to_offsets([len(ids) for ids in encoded])
        if offsets[-1] > len(self._pool):
            self._pool = np.pad(self._pool[: self._pool_size], (0, offsets[-1]))
        self._pool[self._pool_size : offsets[-1]] = list(chain.from_iterable(encoded))
        self._pool_size = int(offsets[-1])
        return offsets[:-1] << _LENGTH_BITS | np.diff(offsets)


def build_token_lookup(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    *,
    table_size: int = 1 << 16,
    cache_size: int = 1 << 20,
) -> TokenLookup:
    """Build a lookup preloaded with up to `table_size` of the most frequent pre-tokens in a sample of the texts.

    Each worker caches up to `cache_size` more. Files ending in `.model` are loaded with `sentencepiece`, all others
    with `tokenizers`. The file is read on the driver and need not exist on the executors. No special tokens, truncation
    or padding are applied. Raises ValueError if the tokenizer is found to merge words across a space.
    """
    encode = _load_tokenizer(tokenizer_file)
    split = _select_splitter(encode)
    sample = (
        docs.select(sanitize_text(text))
        .where(F.octet_length("text") <= _SAMPLE_TEXT_BYTES)
        .take(_SAMPLE_TEXTS)
    )
    return TokenLookup(
        encode,
        split,
        pa.array([row.text for row in sample], pa.string()),
        table_size,
        cache_size,
    )


def with_token_counts(
    docs: DataFrame, lookup: TokenLookup, text: str = "text", output: str = "n_tokens"
) -> DataFrame:
    """Add the token count of each full text, without a shuffle.

    Null and empty texts have 0 tokens. Special tokens within a text follow the tokenizer's default handling. All rows
    are preserved, including duplicates. An existing `output` column is replaced and other columns are preserved. Empty
    input returns no rows.
    """
    get_lookup = broadcast_to_workers(docs.sparkSession, lookup)
    return docs.withColumn(
        output,
        apply_text_udf(
            lambda texts: pa.array(get_lookup().counts(texts)), "bigint", text
        ),
    )


def _load_tokenizer(path: str) -> Encode:
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda texts: model.encode(texts, num_threads=1)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        # The model's internal cache duplicates the lookup's, and its threads retain it after the tokenizer is freed.
        # Unpickling a tokenizer re-enables the cache, so disable it on every call.
        if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return encode


def _select_splitter(encode: Encode) -> Split:
    probe = pa.array([_PROBE_TEXT])
    for split in _SPLITTERS:
        if [
            TokenLookup(encode, split, probe, 0, 0).ids(probe).values.tolist()
        ] == encode([_PROBE_TEXT]):
            return split
    raise ValueError(
        "This tokenizer's tokens reach across words, so they cannot be looked up by word."
    )
