"""Toxicity classifier regularised so that mentioning an identity group does not by itself raise the score.

The model is a sparse logistic regression over words, stems and bigrams. Training uses counterfactual logit
pairing (Garg et al., 2019): each labelled sentence that mentions a group is rewritten to mention another, and the
logit difference is penalised. Weights are non-negative, so benign words cannot offset toxic ones.

Both training and scoring use the maximum logit over sliding-window passages, one starting at each word. Surrounding
clean text therefore cannot dilute a toxic passage, regardless of document length.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarnhouse.llm.arrays import RaggedArray, sizes_to_offsets, mix, concat_ranges
from tarnhouse.llm.counting import hashes_to_slots
from tarnhouse.llm.learning import (
    Adam,
    TrainingExamples,
    SampleLimit,
    labelled_sample,
    sigmoid,
)
from tarnhouse.llm.memory import releases_memory
from tarnhouse.llm.tasks import apply_text_udf, broadcast_to_workers, slice_by_bytes
from tarnhouse.llm.words import split_terms

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "indian",
        "chinese",
        "mexican",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_STEM_BYTES = (4, 5, 6, 7)
# Sum feature weights over at most this many consecutive words, because spurious matches grow with text length.
_PASSAGE_WORDS = 100
_SENTENCE = re.compile(r"[^.!?\n]+")
_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic model whose `weights` are aligned with the sorted feature hashes in `features`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            self.bias
            + _Passages.of(texts, self.features).worst(self.weights).times(self.weights)
        )


@releases_memory
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    bound: SampleLimit = SampleLimit(),
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    sparsity: float = 0.005,
    n_steps: int = 300,
) -> ToxicityModel:
    """Train on the documents (`doc_id`, `text`) labelled in `labels`, sampled up to `bound`; see `labelled_sample`.

    `pairing` weights the mean squared change in sentence logits when `identity_terms` are swapped, relative to the
    mean log loss. `sparsity` is the L1 penalty per unit of weight, relative to the loss summed over documents.
    Without toxic examples, every text scores below 0.5.
    """
    examples = labelled_sample(docs, labels, label, bound)
    features, llr_scores = _select_predictive_features(examples)
    pairs = list(generate_counterfactuals(examples.texts, identity_terms))
    sentences = (
        pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
    )
    passages = [_Passages.of(texts, features) for texts in (examples.texts, *sentences)]

    # Penalise weak features more, so words that co-occur with toxic terms by chance do not absorb their weight.
    l1_penalties = sparsity * (1 + 100 / llr_scores)
    n_examples = max(len(examples.labels), 1)
    weights = np.zeros(len(features))
    bias = np.array([-2.0])
    optimiser = Adam({"weights": weights, "bias": bias}, rate=0.1)
    for _ in range(n_steps):
        # Break ties between passages by log-likelihood ratio. All passages are tied on the first step.
        labelled, original, swapped = (
            batch.worst(weights + 1e-9 * llr_scores) for batch in passages
        )
        errors = (
            examples.weights
            * (sigmoid(bias + labelled.times(weights)) - examples.labels)
            / n_examples
        )
        d_pairs = (
            2
            * pairing
            * (original.times(weights) - swapped.times(weights))
            / max(len(pairs), 1)
        )
        gradient = (
            labelled.column_sums(errors)
            + original.column_sums(d_pairs)
            - swapped.column_sums(d_pairs)
        )
        optimiser.step(
            {
                "weights": gradient + l1_penalties / n_examples,
                "bias": errors.sum(keepdims=True),
            }
        )
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(features[weights > 0], weights[weights > 0], float(bias[0]))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity"
) -> DataFrame:
    """Add a column with the toxicity probability of each full text, without a shuffle.

    Null or empty texts get the model's base rate. All rows, including duplicates, and all columns are preserved,
    except that an existing `output` column is overwritten. Empty input returns no rows.
    """
    get_model = broadcast_to_workers(docs.sparkSession, model)
    return docs.withColumn(
        output,
        apply_text_udf(
            lambda texts: pa.array(get_model().score(texts)), "double", text
        ),
    )


def generate_counterfactuals(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield each lower-cased sentence with identity terms, paired with a copy that swaps them within their category."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    if not substitutes:
        return
    term_pattern = "|".join(map(re.escape, substitutes))
    term_regex = re.compile(rf"\b(?:{term_pattern})\b")
    choose = random.Random(0).choice
    for text in texts.filter(
        pc.match_substring_regex(texts, term_pattern, ignore_case=True)
    ).to_pylist():
        for sentence in filter(term_regex.search, _SENTENCE.findall(text.lower())):
            yield sentence, term_regex.sub(
                lambda match: choose(substitutes[match[0]]), sentence
            )


def _extract_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return word, bigram and stem (proper prefix) hashes, and the index of the word in which each feature ends."""
    terms = split_terms(texts)
    words = terms.hashes()
    lengths = terms.ends - terms.starts
    hashes = [words.values, mix(words.values + mix(np.roll(words.values, 1)))]
    hashes += [mix(terms.hashes(n_bytes).values) for n_bytes in _STEM_BYTES]
    masks = [
        lengths > 0,
        words.places() > 0,
        *(lengths > n_bytes for n_bytes in _STEM_BYTES),
    ]
    selected = np.flatnonzero(np.column_stack(masks))
    word_indices = selected // len(hashes)
    return (
        RaggedArray(
            np.column_stack(hashes).take(selected),
            word_indices.searchsorted(words.bounds),
        ),
        word_indices,
    )


@dataclass(frozen=True)
class _Passages:
    """Sliding windows over each text's feature occurrences, which are stored as vocabulary indices.

    The passage starting at occurrence `i` contains `sizes[i]` occurrences. Because weights are non-negative, a
    passage starting anywhere else cannot outscore the best of these.
    """

    occurrences: RaggedArray
    sizes: np.ndarray
    n_features: int

    @classmethod
    def of(cls, texts: pa.Array, features: np.ndarray) -> _Passages:
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[hashes_to_slots(features, _FILTER_BITS)] = True
        batches, sizes = [], []
        for rows in slice_by_bytes(texts):
            hashes, word_indices = _extract_features(texts[rows])
            is_candidate = prefilter[hashes_to_slots(hashes.values, _FILTER_BITS)]
            hashes = hashes.where(is_candidate)
            feature_indices = np.minimum(
                np.searchsorted(features, hashes.values), len(features) - 1
            )
            is_known = features[feature_indices] == hashes.values
            batches.append(hashes.with_values(feature_indices).where(is_known))
            # Leave a gap after each text so that passages cannot cross text boundaries.
            positions = (
                word_indices[is_candidate][is_known]
                + _PASSAGE_WORDS * batches[-1].owners()
            )
            sizes.append(
                positions.searchsorted(positions + _PASSAGE_WORDS)
                - np.arange(len(positions))
            )
        return cls(RaggedArray.concat(batches), np.concatenate(sizes), len(features))

    def worst(self, weights: np.ndarray) -> _SparseFeatureMatrix:
        """Return the features of each text's highest-scoring passage."""
        matches = self.occurrences
        is_nonempty = self.occurrences.sizes > 0
        prefix_sums = np.append(0.0, np.cumsum(weights[matches.values]))
        scores = prefix_sums[np.arange(len(self.sizes)) + self.sizes] - prefix_sums[:-1]
        offsets = matches.bounds[:-1][is_nonempty]
        maxima = np.flatnonzero(
            scores
            == np.repeat(
                np.maximum.reduceat(scores, offsets), matches.sizes[is_nonempty]
            )
        )
        starts = maxima[maxima.searchsorted(offsets)]
        sizes = np.zeros(len(matches), np.int64)
        sizes[is_nonempty] = self.sizes[starts]
        return _SparseFeatureMatrix(
            RaggedArray(
                matches.values[concat_ranges(starts, self.sizes[starts])],
                sizes_to_offsets(sizes),
            ),
            self.n_features,
        )


@dataclass(frozen=True)
class _SparseFeatureMatrix:
    """Sparse count matrix with one row per text, storing the vocabulary index of each occurrence in one passage."""

    occurrences: RaggedArray
    n_features: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.occurrences.with_values(weights[self.occurrences.values]).sums()

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.occurrences.values,
            np.repeat(row_weights, self.occurrences.sizes),
            self.n_features,
        )


def _select_predictive_features(
    examples: TrainingExamples,
) -> tuple[np.ndarray, np.ndarray]:
    """Return features in two or more toxic texts that at least double the odds, with their log-likelihood ratios."""

    def iter_class_features(label: int) -> Iterator[np.ndarray]:
        texts = examples.texts.filter(examples.labels == label)
        return (
            _extract_features(texts[rows])[0].distinct().values
            for rows in slice_by_bytes(texts)
        )

    features, toxic_freq = np.unique(
        np.concatenate(list(iter_class_features(1))), return_counts=True
    )
    n_toxic, n_clean = toxic_freq.sum() + 1, 1
    features = features[toxic_freq > 1]
    toxic_freq = toxic_freq[toxic_freq > 1]
    clean_freq = np.full(len(features), 0.5)
    for hashes in map(np.sort, iter_class_features(0)):
        clean_freq += np.searchsorted(hashes, features, "right") - np.searchsorted(
            hashes, features
        )
        n_clean += len(hashes)
    base_rate = (toxic_freq + clean_freq) / (n_toxic + n_clean)
    llr = toxic_freq * np.log(toxic_freq / n_toxic / base_rate) + clean_freq * np.log(
        clean_freq / n_clean / base_rate
    )
    is_predictive = toxic_freq / n_toxic >= 2 * clean_freq / n_clean
    return features[is_predictive], llr[is_predictive]
