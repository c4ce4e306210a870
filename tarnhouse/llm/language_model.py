"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020) under a model trained on the corpus.

Each word is predicted from its left and right context, and the log-probabilities are summed. The most frequent
words each have their own symbol in the network. Any other word maps to the symbol of its *shape*, a hash of its
prefix, and receives a share of that symbol's probability proportional to its corpus count.

Counts of frequent words are broadcast. Counts of all other (*rare*) words stay in a table that grows with the
corpus and is joined to the words being scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.arrays import HashTable, RaggedArray, mix
from tarnhouse.llm.counting import count_keys
from tarnhouse.llm.learning import Adam, sampling_key
from tarnhouse.llm.tasks import (
    apply_text_udf,
    broadcast_to_workers,
    tree_sum_vectors,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)
from tarnhouse.llm.window_network import (
    N_PARAMETERS,
    N_SYMBOLS,
    WindowNetwork,
    build_context_windows,
)
from tarnhouse.llm.words import split_pre_tokens
from tarnhouse.session import materialize_as_table

_N_SHAPES = 256
_N_WORD_SYMBOLS = N_SYMBOLS - _N_SHAPES
_BATCH_WORDS = 4_096
# Pseudo-count for unseen words, lower than the count of any word in the corpus.
_UNSEEN_COUNT = 0.5
_PARTIAL_SCORES_TYPE = "struct<n_words: bigint, log_likelihood: double, key: array<bigint>, occurrences: array<bigint>>"


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to their symbol and to log P(word | symbol).

    Entries for frequent words come first, followed by one unseen-word entry per shape.
    """

    numbers: HashTable
    symbols: np.ndarray
    log_shares: np.ndarray
    symbol_counts: np.ndarray

    def encode(self, keys: RaggedArray) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Return each word's symbol and log P(word | symbol), plus a mask of rare words, which are encoded as unseen."""
        word_ids = self.numbers.get(keys.values)
        is_rare = word_ids < 0
        word_ids = np.where(
            is_rare,
            self.numbers.size + (keys.values % _N_SHAPES).view(np.int64),
            word_ids,
        )
        return (
            keys.with_values(self.symbols[word_ids]),
            self.log_shares[word_ids],
            is_rare,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A masked language model with a lookup table for rare words.

    `rare_words` holds the `key` of each corpus word outside the vocabulary and its log-probability `gain` over an
    unseen word.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    rare_words: DataFrame

    def log_probabilities(self, texts: pa.Array) -> RaggedArray:
        """Return the natural log-probability of each word in each text, given its context.

        Looking up rare words runs a Spark job, so this must be called on the driver and not inside a task.
        """
        keys = _hash_word_keys(texts)
        log_probs, is_rare = _predict(self.vocabulary, self.network, keys)
        if is_rare.any():
            rare_keys, inverse = np.unique(
                keys.values[is_rare].view(np.int64), return_inverse=True
            )
            keys_df = self.rare_words.sparkSession.createDataFrame(
                pa.table({"key": rare_keys})
            )
            matched = self.rare_words.join(keys_df, "key", "semi").toArrow()
            gains = np.zeros(len(rare_keys))
            gains[rare_keys.searchsorted(matched["key"].to_numpy())] = matched[
                "gain"
            ].to_numpy()
            log_probs.values[is_rare] += gains[inverse]
        return log_probs


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    *,
    max_words: int = 1 << 20,
    stage_ends: Sequence[float] = (0.125, 1.0),
    learning_rate: float = 0.01,
) -> LanguageModel:
    """Count all words, then train for one epoch over the corpus.

    Training runs in stages, and `stage_ends` gives the cumulative fraction of texts covered after each. Every task
    trains a replica of the network on its own texts, and the replicas are averaged, weighted by word count. The short
    first stage gives later replicas the common starting point that makes averaging work.

    Word counts are exact. Words with a relative frequency of at least `1 / max_words` are broadcast, and the rest are
    stored in a table for the lifetime of the application. Null and empty texts are ignored.
    """
    vocabulary, rare_words = _build_vocabulary(docs, text, max_words)
    network = WindowNetwork.untrained(vocabulary.symbol_counts)
    sample_key = sampling_key(text)
    for start, end in pairwise([-1.0, *stage_ends]):
        network = _train(
            vocabulary,
            network,
            docs.where((sample_key > start) & (sample_key <= end)),
            text,
            learning_rate,
        )
    return LanguageModel(vocabulary, network, rare_words)


def with_pseudo_likelihood(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `n_words`, total `log_likelihood` and per-word `perplexity` for each full text.

    Scores are computed eagerly and joined back on a digest of the text, so the text itself is shuffled only if the
    caller keeps that column.

    Closing punctuation counts as a word. Null and empty texts have no words, a log-likelihood of 0 and a null
    perplexity. All rows, including duplicates, and all columns are preserved, except that existing columns with the
    three output names are replaced. Empty input returns no rows.
    """
    digest = F.unhex(F.sha2(sanitize_text(text), 256))
    partial = docs.select(
        digest.alias("digest"), _partial_scores(model, text).alias("scores")
    )
    partial = materialize_as_table(
        partial.select(
            F.monotonically_increasing_id().alias("row"), "digest", "scores.*"
        )
    )
    rare_words = partial.select(
        "row", F.inline(F.arrays_zip("key", "occurrences"))
    ).join(model.rare_words, "key")
    gains = rare_words.groupBy("row").agg(
        F.sum(F.col("occurrences") * F.col("gain")).alias("gain")
    )

    n_words = F.max("n_words")
    total = F.max(F.col("log_likelihood") + F.coalesce("gain", F.lit(0.0)))
    fields = {
        "n_words": n_words,
        "log_likelihood": total,
        "perplexity": F.exp(F.try_divide(-total, n_words)),
    }
    scores_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    scores = materialize_as_table(
        partial.join(gains, "row", "left")
        .groupBy("digest")
        .agg(scores_struct.alias("scores"))
    )

    join_key = unique_column_name(docs, "digest")
    scores_col = unique_column_name(docs, "scores")
    joined = docs.withColumn(join_key, digest).join(
        scores.toDF(join_key, scores_col), join_key, "left"
    )
    return with_struct_fields(joined, F.col(scores_col), *fields).drop(
        join_key, scores_col
    )


def _partial_scores(model: LanguageModel, text: str) -> Column:
    """Score each text with rare words treated as unseen, and list the `key` and `occurrences` of each rare word."""
    get_model = broadcast_to_workers(
        model.rare_words.sparkSession, (model.vocabulary, model.network)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        keys = _hash_word_keys(texts)
        log_probs, is_rare = _predict(*get_model(), keys)
        rare_keys = keys.where(is_rare)
        unique_keys, word_ids = np.unique(rare_keys.values, return_inverse=True)
        pairs, occurrences = np.unique(
            rare_keys.owners() * len(unique_keys) + word_ids, return_counts=True
        )
        text_ids, word_ids = np.divmod(pairs, len(unique_keys))
        keys_by_text = RaggedArray(
            unique_keys[word_ids], text_ids.searchsorted(np.arange(len(texts) + 1))
        )
        columns = [
            log_probs.sizes,
            log_probs.sums(),
            keys_by_text.to_arrow(),
            keys_by_text.with_values(occurrences).to_arrow(),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_words", "log_likelihood", "key", "occurrences"]
        )

    return apply_text_udf(score_batch, _PARTIAL_SCORES_TYPE, text)


def _predict(
    vocabulary: Vocabulary, network: WindowNetwork, keys: RaggedArray
) -> tuple[RaggedArray, np.ndarray]:
    """Return each word's log-probability and a mask of the rare words, whose gain has not been added yet."""
    symbols, log_shares, is_rare = vocabulary.encode(keys)
    contexts = build_context_windows(symbols)
    log_probs = log_shares.astype(np.float64)
    for start in range(0, len(log_probs), _BATCH_WORDS):
        batch = slice(start, start + _BATCH_WORDS)
        log_probs[batch] += network.log_probabilities(
            contexts[batch], symbols.values[batch]
        )
    return symbols.with_values(log_probs), is_rare


def _hash_word_keys(texts: pa.Array) -> RaggedArray:
    """Hash each word to a key such that `key % _N_SHAPES` is the word's shape."""
    words = split_pre_tokens(texts)
    hashes = words.hashes()
    shapes = mix(np.arange(1 << 16)) % _N_SHAPES
    prefixes = (
        words.data[words.starts].astype(np.int64) << 8
        | words.data[np.minimum(words.starts + 1, words.ends - 1)]
    )
    return hashes.with_values(hashes.values * _N_SHAPES + shapes[prefixes])


def _build_vocabulary(
    docs: DataFrame, text: str, max_words: int
) -> tuple[Vocabulary, DataFrame]:
    """Build the vocabulary of frequent words and the lookup table of rare words."""
    counts = materialize_as_table(
        count_keys(docs, text, lambda texts: _hash_word_keys(texts).values)
    )
    by_shape = (
        counts.groupBy(F.pmod("key", F.lit(_N_SHAPES))).agg(F.sum("count")).toArrow()
    )
    shape_counts = np.bincount(
        by_shape[0].to_numpy(), by_shape[1].to_numpy(), _N_SHAPES
    )
    is_frequent = F.col("count") >= max(2.0, float(shape_counts.sum()) / max_words)
    rare_words = counts.where(~is_frequent).select(
        "key", F.log(F.col("count") / _UNSEEN_COUNT).alias("gain")
    )
    frequent = (
        counts.where(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("key", "ascending")])
    )
    keys = frequent["key"].to_numpy().view(np.uint64)
    frequent_counts = frequent["count"].to_numpy()

    word_ids = np.arange(len(keys))
    shapes = (keys % _N_SHAPES).view(np.int64)
    word_index = HashTable(len(keys))
    word_index.put(keys, word_ids)
    frequent_symbols = np.where(
        word_ids < _N_WORD_SYMBOLS, word_ids, _N_WORD_SYMBOLS + shapes
    )
    symbols = np.append(frequent_symbols, _N_WORD_SYMBOLS + np.arange(_N_SHAPES))
    rare_counts = shape_counts - np.bincount(shapes, frequent_counts, _N_SHAPES)
    symbol_counts = np.bincount(
        symbols, np.append(frequent_counts, rare_counts + _UNSEEN_COUNT), N_SYMBOLS
    )
    log_shares = np.log(
        np.append(frequent_counts, np.full(_N_SHAPES, _UNSEEN_COUNT))
        / symbol_counts[symbols]
    )
    return (
        Vocabulary(
            word_index,
            symbols.astype(np.int16),
            log_shares.astype(np.float32),
            symbol_counts,
        ),
        rare_words,
    )


def _train(
    vocabulary: Vocabulary,
    initial: WindowNetwork,
    docs: DataFrame,
    text: str,
    learning_rate: float,
) -> WindowNetwork:
    get_model = broadcast_to_workers(docs.sparkSession, (vocabulary, initial))

    def train_replica(slices: Iterator[pa.Array]) -> np.ndarray:
        """Train a local replica and return its parameters scaled by the word count, with that count appended."""
        vocab, base_network = get_model()
        network = WindowNetwork(base_network.vector.copy())
        n_words = 0
        optimiser = Adam({"all": network.vector}, learning_rate)
        for texts in slices:
            symbols, _, _ = vocab.encode(_hash_word_keys(texts))
            contexts = build_context_windows(symbols)
            n_batches = -(-len(symbols.values) // _BATCH_WORDS)
            # Use strided mini-batches so that each one mixes words from all texts in the slice.
            for offset in range(n_batches):
                optimiser.step(
                    {
                        "all": network.gradient(
                            contexts[offset::n_batches],
                            symbols.values[offset::n_batches],
                        )
                    }
                )
            n_words += len(symbols.values)
        return np.append(network.vector.astype(np.float64) * n_words, n_words)

    weighted_sum = tree_sum_vectors(docs, text, train_replica, N_PARAMETERS + 1)
    if not weighted_sum[-1]:
        return initial
    return WindowNetwork((weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32))
