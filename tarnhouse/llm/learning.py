"""Shared training utilities: the holdout split, size-limited sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.memory import releases_memory
from tarnhouse.llm.tasks import sanitize_text
from tarnhouse.session import materialize_as_table, materialize_with_metrics

_SAMPLE_KEY_RANGE = 1 << 62


@dataclass(frozen=True)
class SampleLimit:
    """Upper limits on the row count and total text bytes of a training sample."""

    max_rows: int = 8_000
    max_bytes: int = 32 << 20


@dataclass(frozen=True)
class TrainingExamples:
    """Texts with binary labels and sample weights. The weights average 1 and restore the original class balance."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are reserved for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def sampling_key(column: str) -> Column:
    """Hash `column` to a deterministic pseudo-random value between 0 and 1, for sampling and ordering rows."""
    return (
        F.pmod(F.xxhash64(column), F.lit(_SAMPLE_KEY_RANGE)) / _SAMPLE_KEY_RANGE
    ).alias("turn")


@releases_memory
def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, bound: SampleLimit
) -> TrainingExamples:
    """Collect a stratified sample of full texts whose `label` is 0 or 1, allotting each class up to half of `bound`.

    The tables are joined on `doc_id`, and a document with several labels takes the highest. Blank texts and null
    ids or labels are dropped. Ids are sampled before any text is read, so the corpus is never shuffled.
    """
    valid_labels = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label")
    )
    class_sizes = valid_labels.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    fractions = np.array(
        [min(1.0, bound.max_rows / 2 / max(size, 1)) for size in class_sizes]
    )
    sample_key = sampling_key("doc_id") / F.lit(fractions.tolist())[F.col("label")]
    sampled_ids = (
        valid_labels.withColumn("turn", sample_key)
        .where("turn <= 1")
        .orderBy("turn")
        .limit(bound.max_rows)
    )

    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    labelled = labelled.where(F.col("text").rlike(r"\S")).select(
        sanitize_text("text"), "label", "turn"
    )
    sample = collect_bounded_sample(labelled, F.octet_length("text"), bound)
    targets = sample["label"].to_numpy()
    weights = 1 / fractions[targets]
    return TrainingExamples(
        sample["text"].combine_chunks(),
        targets,
        weights * len(weights) / max(weights.sum(), 1),
    )


def collect_bounded_sample(
    df: DataFrame, n_bytes: Column, bound: SampleLimit
) -> pa.Table:
    """Collect distinct rows in order of the sampling key `turn`, up to the row and byte limits of `bound`.

    `df` should already be downsampled to roughly that size.
    """
    candidates = df.where(n_bytes <= bound.max_bytes).distinct()
    sample, metrics = materialize_with_metrics(
        candidates, materialize_as_table, count=F.count("*"), size=F.sum(n_bytes)
    )
    if metrics["count"] > bound.max_rows or (metrics["size"] or 0) > bound.max_bytes:
        sample_keys, sizes = zip(
            *sample.select("turn", n_bytes).orderBy("turn").take(bound.max_rows + 1)
        )
        cutoff = min(
            bound.max_rows, np.searchsorted(np.cumsum(sizes), bound.max_bytes, "right")
        )
        sample = sample.where(F.col("turn") < sample_keys[cutoff])
    return sample.toArrow().sort_by(
        [(name, "ascending") for name in ("turn", df.columns[0])]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Mapping[str, np.ndarray], rate: float):
        self._parameters = parameters
        self._rate = rate
        self._n_steps = 0
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        self._n_steps += 1
        step_size = (
            self._rate * (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._parameters[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
