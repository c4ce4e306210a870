"""Multinomial naive Bayes classification of short strings in a `text` column.

The model is a pair of tables rather than MLlib's dense matrix, so it stays distributed regardless of
vocabulary size and label count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.operators.groups import prepare_for_skew_join
from tarnhouse.session import materialize_with_metrics

SMOOTHING = 0.5

# Sentinel token appended once to every text, so its count is the number of texts per label.
_ANY_TEXT = ""


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


@dataclass(frozen=True)
class NaiveBayes:
    """Sparse model: `word_weights` holds only observed (word, label) pairs; `label_weights` covers unseen pairs."""

    word_weights: DataFrame
    label_weights: DataFrame
    most_common_label: str | None

    @classmethod
    def fit(cls, examples: DataFrame) -> NaiveBayes:
        """Fit the model to rows with a `text` and a non-null `label`."""
        words = examples.select(
            "label",
            F.explode(F.array_append(_words(F.col("text")), _ANY_TEXT)).alias("word"),
        )
        is_sentinel = F.col("word") == _ANY_TEXT
        counts, metrics = materialize_with_metrics(
            words.groupBy("word", "label").count(),
            most_common=F.max_by(
                "label", F.when(is_sentinel, F.struct("count", "label"))
            ),
        )
        vocab_size = counts.select(F.count_distinct("word")).scalar()
        n_words = F.sum(F.when(is_sentinel, 0).otherwise(F.col("count")))
        label_stats = counts.groupBy("label").agg(
            F.log(F.sum(F.when(is_sentinel, F.col("count")))).alias("prior"),
            n_words.alias("n_words"),
        )
        unseen_log_prob = F.log(SMOOTHING / (F.col("n_words") + SMOOTHING * vocab_size))
        return cls(
            counts.where(~is_sentinel).select(
                "word", "label", F.log1p(F.col("count") / SMOOTHING).alias("gain")
            ),
            label_stats.select("label", "prior", unseen_log_prob.alias("unseen")),
            metrics["most_common"],
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted`: the most likely label sharing a word with `text`, falling back to the most common label."""
        texts = df.select("text").distinct().withColumn("words", _words(F.col("text")))
        words = texts.select(
            "text", F.size("words").alias("length"), F.explode("words").alias("word")
        )
        # Decimal sums are order-independent, so near ties resolve deterministically.
        scores = (
            words.join(self.word_weights, "word")
            .groupBy("text", "length", "label")
            .agg(F.sum(F.col("gain").cast("decimal(18,12)")).alias("gain"))
        )
        predictions = (
            scores.join(prepare_for_skew_join(self.label_weights), "label")
            .groupBy("text")
            .agg(
                F.expr(
                    "max_by(label, struct(prior + length * unseen + gain, label)) AS predicted"
                )
            )
        )
        fallback = F.lit(self.most_common_label).cast("string")
        return df.join(prepare_for_skew_join(predictions), "text", "left").withColumn(
            "predicted", F.coalesce("predicted", fallback)
        )
