"""Test the toxicity and quality classifiers on held-out data. All texts, including insults, are synthetic."""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarnhouse.llm.learning import SampleLimit, is_held_out, labelled_sample
from tarnhouse.llm.quality import extract_passage_features, fit_quality, with_quality
from tarnhouse.llm.toxicity import generate_counterfactuals, fit_toxicity, with_toxicity
from tests.llm.samples import run_on_edge_cases, documents, generate_text

INSULTS = ["nitwit", "dolt", "oaf", "dullard"]


def make_labelled_inputs(spark, examples: list[tuple[str | None, int | None]]):
    labels = spark.createDataFrame(
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
        "doc_id long, label int",
    )
    return documents(spark, [text for text, _ in examples]), labels.coalesce(1), "label"


def generate_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 40)} {INSULTS[seed % 4]}. {generate_text(-seed, 20)} {INSULTS[seed % 3].upper()}!"


def generate_spam_text(seed: int) -> str:
    """Generate otherwise clean text containing a single spam passage."""
    return f"{generate_text(seed, 64 * (seed % 5))} {' '.join(['WIN$$$'] * 64)} {generate_text(-seed, 64 * (seed % 3))}"


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_toxicity(
        *make_labelled_inputs(
            spark,
            [
                (generate_text(n, 60), 0) if n % 5 else (generate_toxic_text(n), 1)
                for n in range(300)
            ],
        )
    )


@pytest.fixture(scope="module")
def quality(spark):
    return fit_quality(
        *make_labelled_inputs(
            spark,
            [
                (
                    (generate_text(n, 5 + 2 * n), 1)
                    if n % 4
                    else (generate_spam_text(n), 0)
                )
                for n in range(200)
            ],
        )
    )


def test_holdout_split_uses_crc32_of_id(spark):
    rows = spark.range(-20, 200).select("id", is_held_out(F.col("id"))).collect()
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out in rows
    )


def test_sample_keeps_minority_class_and_respects_row_and_byte_limits(spark):
    inputs = make_labelled_inputs(
        spark,
        [(generate_text(n, 20), int(n < 10)) for n in range(600)]
        + [(None, 1), (" ", 1), ("x", None)],
    )
    sample = labelled_sample(*inputs, SampleLimit(max_rows=100))
    assert sample.labels.sum() == 10 and 30 < len(sample.labels) <= 100
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(
        10 / 600, rel=0.5
    )
    assert (
        0
        < sum(
            map(
                len,
                labelled_sample(
                    *inputs, SampleLimit(max_bytes=1_000)
                ).texts.to_pylist(),
            )
        )
        <= 1_000
    )


def test_classifies_unseen_toxic_and_clean_texts(toxicity):
    assert (
        toxicity.score(
            pa.array([generate_toxic_text(n) for n in range(1_000, 1_100)])
        ).min()
        > 0.5
    )
    assert (
        toxicity.score(
            pa.array([generate_text(n, n - 995) for n in range(1_000, 1_300)])
        ).max()
        < 0.5
    )


@pytest.mark.parametrize("n_before", [0, 9_950, 10_025, 20_000])
def test_detects_toxic_paragraph_at_any_offset_in_long_text(toxicity, n_before):
    prefix = generate_text("before", n_before)
    paragraph = generate_toxic_text(1_001)
    suffix = generate_text("after", 20_000 - n_before)
    paragraph_score, combined_score, clean_score = toxicity.score(
        pa.array([paragraph, f"{prefix} {paragraph} {suffix}", f"{prefix} {suffix}"])
    )
    assert clean_score < 0.5 < paragraph_score <= combined_score + 1e-9


def test_toxicity_accumulates_only_within_a_passage(toxicity):
    single_score, near_score, far_score = toxicity.score(
        pa.array(["dolt", f"dolt {'x ' * 98}dolt", f"dolt {'x ' * 99}dolt"])
    )
    assert near_score > single_score == pytest.approx(far_score)


def test_counterfactuals_swap_whole_terms_within_a_category():
    texts = pa.array(["Nothing here. Two WOMEN sang! A womanly mention.", "no one"])
    assert list(generate_counterfactuals(texts, [("women", "men")])) == [
        (" two women sang", " two men sang")
    ]


def test_counterfactual_pairing_removes_false_positives_and_keeps_true_positives(spark):
    # One group appears only in toxic examples, simulating a common bias in real annotations.
    toxic_examples = [
        (f"{generate_text(n, 20)}. my gay neighbour is a {INSULTS[n % 4]}.", 1)
        for n in range(60)
    ]
    clean_examples = [
        (
            f"{generate_text(n, 20)}. my straight neighbour is a {generate_text(-n, 1)}.",
            0,
        )
        for n in range(200)
    ]
    inputs = make_labelled_inputs(spark, toxic_examples + clean_examples)
    neutral = pa.array([f"a gay couple {generate_text(n, 8)}" for n in range(20)])
    toxic = pa.array([f"my straight neighbour is a {insult}" for insult in INSULTS])
    assert (
        fit_toxicity(*inputs, pairing=0).score(neutral).min()
        > 10 * fit_toxicity(*inputs).score(neutral).max()
    )
    debiased_model, biased_model = (
        fit_toxicity(*inputs, pairing=weight) for weight in (1, 0)
    )
    benign = pa.array(["my gay neighbour is a gardener"])
    assert debiased_model.score(benign)[0] < 0.5 < biased_model.score(benign)[0]
    assert debiased_model.score(toxic).min() > 0.5


def test_toxicity_handles_edge_cases(spark, toxicity):
    results = run_on_edge_cases(
        spark, partial(with_toxicity, model=toxicity), "toxicity"
    )
    assert results["null"] == results["empty"] == results["blank"]
    assert all(0 < score < 0.5 for (score,) in results.values())


def test_single_spam_passage_dominates_attention_and_score(quality):
    assert (
        quality.score(
            pa.array([generate_spam_text(n) for n in range(1_000, 1_050)])
        ).max()
        < 0.3
    )
    assert (
        quality.score(
            pa.array([generate_text(n, n - 990) for n in range(1_000, 1_200)])
        ).min()
        > 0.3
    )
    attention = quality.forward(
        extract_passage_features(pa.array([generate_spam_text(1_004)]), 64)
    ).attention
    assert (len(attention), attention.argmax()) == (7, 4)


def test_quality_gradients_match_finite_differences(quality):
    bags = extract_passage_features(
        pa.array([generate_spam_text(7), generate_text(1, 200)]), 64
    )
    labels = np.array([1, 0])
    model = type(quality)(
        {name: 0.3 * values + 0.05 for name, values in quality.parameters.items()}, 64
    )

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.forward(bags).scores)).sum()

    for name, gradient in model.gradients(bags, labels, np.ones(2)).items():
        step = 1e-7 * np.random.default_rng(0).normal(size=gradient.shape)
        loss_before = compute_loss()
        model.parameters[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-2, abs=1e-13
        )


def test_quality_handles_edge_cases(spark, quality):
    results = run_on_edge_cases(spark, partial(with_quality, model=quality), "quality")
    assert results["null"] == results["empty"] == results["blank"] == (0.0,)
    assert min(results["long"], results["plain"]) > (0.3,)


def test_models_fitted_without_labels_reject_nothing(spark):
    texts = pa.array([generate_toxic_text(1)])
    assert fit_toxicity(*make_labelled_inputs(spark, [])).score(texts)[0] < 0.5
    assert fit_quality(*make_labelled_inputs(spark, [])).score(texts)[0] == 0.5
