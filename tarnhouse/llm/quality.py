"""Document quality classifier based on attention-based multiple instance learning.

Each document is a bag of passages. Passages are encoded and pooled into a weighted mean using gated attention
(Ilse, Tomczak and Welling, 2018), and the pooled vector is classified. The encoder, attention and classifier are
trained jointly using only document-level labels.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarnhouse.llm.arrays import RaggedArray, sizes_to_offsets, mix
from tarnhouse.llm.counting import hashes_to_slots
from tarnhouse.llm.learning import Adam, SampleLimit, labelled_sample, sigmoid
from tarnhouse.llm.memory import releases_memory
from tarnhouse.llm.tasks import apply_text_udf, broadcast_to_workers, slice_by_bytes
from tarnhouse.llm.words import split_words

# ASCII character classes. Two additional classes cover the remaining ASCII characters and non-ASCII bytes.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "\"'()-",
)
_N_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 2
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES)
                if chr(byte) in chars
            ),
            _N_CHARACTER_CLASSES - 1 - (byte < 128),
        )
        for byte in range(256)
    ]
)
_N_LENGTH_BUCKETS = 16
_WORD_BITS = 6

_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_BATCH_SIZE = 64
_WEIGHT_DECAY = 1e-4


class _ForwardPass(NamedTuple):
    encoded: np.ndarray
    proposal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    parameters: dict[str, np.ndarray]
    passage_words: int

    def score(self, texts: pa.Array) -> np.ndarray:
        bags = extract_passage_features(texts, self.passage_words)
        return np.where(bags.sizes > 0, self.forward(bags).scores, 0.0)

    def forward(self, bags: RaggedArray) -> _ForwardPass:
        weights, bag_idx = self.parameters, bags.owners()
        encoded = np.tanh(bags.values @ weights["encoder"] + weights["encoder_bias"])
        proposal = np.tanh(encoded @ weights["proposal"])
        gate = sigmoid(encoded @ weights["gate"])
        # Both factors are in [-1, 1], so the exponent is bounded by the L1 norm of the short attention weight vector.
        exp_logits = np.exp((proposal * gate) @ weights["attention"])
        attention = exp_logits / bags.with_values(exp_logits).sums()[bag_idx]
        pooled = bags.with_values(attention[:, None] * encoded).sums()
        scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _ForwardPass(encoded, proposal, gate, attention, pooled, scores)

    def gradients(
        self, bags: RaggedArray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the log loss, with bags weighted by `sample_weights`."""
        weights, bag_idx = self.parameters, bags.owners()
        encoded, proposal, gate, attention, pooled, scores = self.forward(bags)
        d_logit = sample_weights * (scores - labels)
        d_pooled = np.outer(d_logit, weights["output"])[bag_idx]
        d_attention_logit = attention * ((encoded - pooled[bag_idx]) * d_pooled).sum(
            axis=1
        )
        d_gated = np.outer(d_attention_logit, weights["attention"])
        d_proposal = d_gated * gate * (1 - proposal**2)
        d_gate = d_gated * proposal * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_proposal @ weights["proposal"].T
            + d_gate @ weights["gate"].T
        )
        d_encoded *= 1 - encoded**2
        return {
            "encoder": bags.values.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "proposal": encoded.T @ d_proposal,
            "gate": encoded.T @ d_gate,
            "attention": d_attention_logit @ (proposal * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }


@releases_memory
def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    bound: SampleLimit = SampleLimit(),
    passage_words: int = 64,
    n_steps: int = 500,
) -> QualityModel:
    """Fit the model on a sample of labelled documents (`doc_id`, `text`) capped by `bound`; see `labelled_sample`.

    Without training examples, every text containing at least one word scores 0.5.
    """
    examples = labelled_sample(docs, labels, label, bound)
    bags = RaggedArray.concat(
        [
            extract_passage_features(examples.texts[row_slice], passage_words)
            for row_slice in slice_by_bytes(examples.texts)
        ]
    )
    rng = np.random.default_rng(0)
    model = QualityModel(_initial_parameters(bags.values.shape[1], rng), passage_words)
    optimiser = Adam(model.parameters, rate=0.02)
    for _ in range(n_steps if len(bags) else 0):
        batch_idx = rng.integers(len(bags), size=_BATCH_SIZE)
        gradients = model.gradients(
            bags.take(batch_idx),
            examples.labels[batch_idx],
            examples.weights[batch_idx] / _BATCH_SIZE,
        )
        optimiser.step(
            {
                name: gradients[name] + _WEIGHT_DECAY * values
                for name, values in model.parameters.items()
            }
        )
    return model


def with_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", output: str = "quality"
) -> DataFrame:
    """Add the probability that each text is high quality, scored over all its passages, without a shuffle.

    Null texts and texts without words score 0. All rows are preserved, including duplicates. An existing `output`
    column is replaced and other columns are preserved. Empty input returns no rows.
    """
    get_model = broadcast_to_workers(docs.sparkSession, model)
    return docs.withColumn(
        output,
        apply_text_udf(
            lambda texts: pa.array(get_model().score(texts)), "double", text
        ),
    )


def extract_passage_features(texts: pa.Array, passage_words: int) -> RaggedArray:
    """Split each text evenly into passages of at most `passage_words` words and return one feature row per passage.

    Features are normalized word histograms (by first, middle and last character class, length and hash bucket) and
    the rates of consecutive duplicate words, duplicate words in the passage and duplicate bigrams in the document.
    """
    words = split_words(texts)
    doc_hashes = words.hashes()
    hashes = doc_hashes.values
    doc_idx = doc_hashes.owners()
    n_passages = -(-doc_hashes.sizes // passage_words)
    offsets = sizes_to_offsets(n_passages)
    passage_idx = (
        offsets[doc_idx]
        + doc_hashes.places() * n_passages[doc_idx] // doc_hashes.sizes[doc_idx]
    )
    prev_hashes = np.where(doc_hashes.places() > 0, np.roll(hashes, 1), 0)

    def count_per_passage(bins: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            passage_idx * n_bins + bins, minlength=offsets[-1] * n_bins
        ).reshape(-1, n_bins)

    n_words = np.bincount(passage_idx, minlength=offsets[-1])
    distinct_bigram_ratio = doc_hashes.with_values(
        hashes + mix(prev_hashes)
    ).distinct().sizes / np.maximum(doc_hashes.sizes, 1)
    passage_word_keys = np.sort(passage_idx << 32 | hashes_to_slots(hashes, 32))
    char_positions = (
        words.starts,
        (words.starts + words.ends - 1) // 2,
        words.ends - 1,
    )
    counts = [
        *(
            count_per_passage(
                _BYTE_TO_CLASS[words.data[positions]], _N_CHARACTER_CLASSES
            )
            for positions in char_positions
        ),
        count_per_passage(
            np.minimum(words.ends - words.starts, _N_LENGTH_BUCKETS) - 1,
            _N_LENGTH_BUCKETS,
        ),
        count_per_passage(hashes_to_slots(hashes, _WORD_BITS), 1 << _WORD_BITS),
        np.bincount(passage_idx[hashes == prev_hashes], minlength=offsets[-1]),
        np.bincount(
            passage_word_keys[1:][passage_word_keys[1:] == passage_word_keys[:-1]]
            >> 32,
            minlength=offsets[-1],
        ),
        np.repeat(1 - distinct_bigram_ratio, n_passages) * n_words,
    ]
    return RaggedArray(
        (np.column_stack(counts) / n_words[:, None]).astype(np.float32), offsets
    )


def _initial_parameters(
    n_features: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    return {
        "encoder": rng.normal(0, 0.3, (n_features, _ENCODING_SIZE)),
        "encoder_bias": np.zeros(_ENCODING_SIZE),
        "proposal": rng.normal(0, 0.2, (_ENCODING_SIZE, _ATTENTION_SIZE)),
        "gate": rng.normal(0, 0.2, (_ENCODING_SIZE, _ATTENTION_SIZE)),
        "attention": rng.normal(0, 0.2, _ATTENTION_SIZE),
        "output": np.zeros(_ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }
