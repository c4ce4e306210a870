"""Test the window network's gradient and probabilities, and language model scores on a synthetic grammar."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tarnhouse.llm.arrays import RaggedArray
from tarnhouse.llm.language_model import fit_language_model, with_pseudo_likelihood
from tarnhouse.llm.window_network import (
    N_PARAMETERS,
    N_SYMBOLS,
    WindowNetwork,
    build_context_windows,
)
from tests.llm.samples import WORDS, run_on_edge_cases, documents

NETWORK = WindowNetwork(np.random.default_rng(0).normal(0, 0.3, N_PARAMETERS))


def phrases(seed: int, n_phrases: int) -> list[str]:
    """Generate words in fixed trigrams, so each word is predictable from either neighbour in its trigram."""
    starts = random.Random(seed).choices(range(0, 90, 3), k=n_phrases)
    return [word for start in starts for word in WORDS[start : start + 3]]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, [" ".join(phrases(n, 300)) for n in range(800)])
    )


def test_context_is_bidirectional_and_excludes_target_word_and_other_documents():
    windows = build_context_windows(
        RaggedArray(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]))
    )
    assert np.where(windows == N_SYMBOLS, 0, windows).tolist() == [
        [0, 0, 2, 3],
        [0, 1, 3, 0],
        [1, 2, 0, 0],
        [0, 0, 0, 0],
    ]


def test_symbol_probabilities_sum_to_one():
    log_probs = NETWORK.log_probabilities(
        np.tile([5, 900, 7, N_SYMBOLS], (N_SYMBOLS, 1)), np.arange(N_SYMBOLS)[::-1]
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    batch = rng.integers(N_SYMBOLS + 1, size=(200, 4)), rng.integers(
        N_SYMBOLS, size=200
    )
    for step in rng.normal(0, 1e-8, (3, N_PARAMETERS)):
        loss_delta = NETWORK.log_probabilities(*batch) - WindowNetwork(
            NETWORK.vector + step
        ).log_probabilities(*batch)
        assert loss_delta.mean() == pytest.approx(
            NETWORK.gradient(*batch) @ step, rel=1e-3
        )


def test_unseen_text_has_much_lower_perplexity_than_shuffled_text(model):
    words = phrases(-1, 100)
    log_probs = model.log_probabilities(
        pa.array(
            [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
        )
    )
    original_perplexity, shuffled_perplexity = np.exp(-log_probs.sums() / len(words))
    assert original_perplexity < 3 and shuffled_perplexity > 90


def test_predicts_word_from_left_or_right_context(model):
    first, second, third, other_phrase = *WORDS[:3], " ".join(WORDS[30:33])
    log_probs = model.log_probabilities(
        pa.array(
            [
                f"{first} {second} {third}",
                f"{first} {other_phrase}",
                f"{other_phrase} {third}",
            ]
        )
    )
    assert (
        log_probs[0][0] > log_probs[1][0] + 2
        and log_probs[0][-1] > log_probs[2][-1] + 2
    )


def test_words_outside_broadcast_vocabulary_are_scored_by_exact_counts(spark):
    # These words share a prefix, so only their counts distinguish them. The last is absent from the training corpus.
    counts = {"zza": 40, "zzb": 5, "zzc": 1, "zzd": 0}
    corpus = ["the " * 1_000, *(f"{word} " * count for word, count in counts.items())]
    model = fit_language_model(documents(spark, corpus), max_words=4)
    texts = [f"the {word} the {word}" for word in counts] * 2
    rows = with_pseudo_likelihood(
        documents(spark, texts, [1, 1, None, None] * 2), model
    ).collect()
    assert sorted(row.text for row in rows) == sorted(texts)
    scores = {row.text: row.log_likelihood for row in rows}
    frequent_score, rare_score, singleton_score, unseen_score = (
        scores[text] for text in texts[:4]
    )
    assert [
        frequent_score - singleton_score,
        rare_score - singleton_score,
    ] == pytest.approx([2 * math.log(40), 2 * math.log(5)], rel=1e-5)
    assert unseen_score < singleton_score - 1
    assert model.log_probabilities(pa.array(texts)).sums() == pytest.approx(
        [scores[text] for text in texts], rel=1e-5
    )


def test_pseudo_likelihood_handles_edge_cases(spark):
    def fit_and_score(df):
        return with_pseudo_likelihood(df, fit_language_model(df))

    results = run_on_edge_cases(
        spark, fit_and_score, "n_words", "log_likelihood", "perplexity"
    )
    assert results["null"] == results["empty"] == results["blank"] == (0, 0.0, None)
    n_words, log_likelihood, perplexity = results["long"]
    assert n_words == 250_000 and perplexity == pytest.approx(
        math.exp(-log_likelihood / n_words)
    )
