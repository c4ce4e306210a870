"""Test SimHash windows and the Hamming index against brute force, and leak detection on synthetic text."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from tarnhouse.llm.arrays import mix
from tarnhouse.llm.decontamination import (
    HammingIndex,
    LeakRule,
    cumulative_bit_votes,
    window_fingerprints,
    with_leaks,
)
from tests.llm.samples import LONG_TEXT, run_on_edge_cases, documents, generate_text


def items(spark, texts, ids=None):
    return documents(spark, texts, ids).toDF("item_id", "text")


def test_window_fingerprints_match_weighted_majority_despite_overflow():
    word_hashes = mix(np.arange(12_000))
    weights = np.arange(12_000) % 8 + 1
    votes = (
        2 * np.unpackbits(word_hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    ) * weights[:, None]
    majority_bits = (
        np.lib.stride_tricks.sliding_window_view(votes, 20, axis=0).sum(axis=2) > 0
    )
    assert (
        window_fingerprints(cumulative_bit_votes(word_hashes, weights), 20)
        == np.packbits(majority_bits).view(np.uint64)
    ).all()


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_index_finds_exactly_the_fingerprints_within_the_radius(radius):
    fingerprints = mix(np.arange(50) // 2)
    bit_flips = np.random.default_rng(0).random((5_000, 64)) < (radius + 0.5) / 64
    queries = np.tile(fingerprints, 100) ^ np.packbits(bit_flips).view(np.uint64)
    expected_pairs = np.argwhere(
        np.bitwise_count(queries[:, None] ^ fingerprints) <= radius
    )
    assert 1_000 < len(expected_pairs) < 9_000
    assert HammingIndex(fingerprints, radius).search(queries) == set(
        map(tuple, expected_pairs.tolist())
    )


@pytest.mark.parametrize("bytes_per_pass", [4 << 20, 15_000])
def test_detects_items_of_any_length_at_correct_offsets(spark, bytes_per_pass):
    benchmark = [
        generate_text(f"item {n_words}", n_words) for n_words in (*range(3, 64), 3_000)
    ]
    texts = [
        f"{generate_text(i, i * 37 % 200)}\n“{item.upper()}!” {generate_text(-i, i % 3)}"
        for i, item in enumerate(benchmark)
    ]
    rows = with_leaks(
        documents(spark, texts), items(spark, benchmark), bytes_per_pass=bytes_per_pass
    ).collect()
    assert {row.doc_id: row.leaks for row in rows} == {
        i: [(i, i * 37 % 200, 1.0)] for i in range(len(texts))
    }


def test_detects_minor_edits_but_not_reordered_partial_or_cross_document_matches(spark):
    words = generate_text("item", 60).split()
    variants = [
        words[:30] + ["changed"] + words[31:],
        words[:54],
        words[4:],
        words[::-1],
        words[:30],
        words[30:],
    ]
    rows = with_leaks(
        documents(spark, list(map(" ".join, variants))), items(spark, [" ".join(words)])
    ).collect()
    assert [len(row.leaks) for row in rows] == [1, 1, 1, 0, 0, 0]
    assert rows[0].leaks[0].similarity == pytest.approx(51 / 56)


@pytest.mark.parametrize("radius", [3, 11])
def test_detects_all_edited_copies_matching_leak_rule_at_any_radius(spark, radius):
    # The benchmark items and their edited copies are synthetic.
    benchmark = [generate_text(f"item {i}", 60 + i) for i in range(60)]
    texts = []
    expected = []
    for i, words in enumerate(map(str.split, benchmark)):
        n_trimmed = len(words) * 15 // 100
        for variant in (
            words[:-n_trimmed],
            words[n_trimmed:],
            [*words[:25], *"vwxyz", *words[30:]],
        ):
            texts.append(
                " ".join(
                    [
                        generate_text(i, 90),
                        *words[20:25],
                        *variant,
                        generate_text(-i, 90),
                    ]
                )
            )
            expected.append([i])
    rows = with_leaks(
        documents(spark, texts), items(spark, benchmark), LeakRule(radius=radius)
    ).collect()
    assert [[leak.item_id for leak in row.leaks] for row in rows] == expected


def test_leak_detection_handles_edge_cases(spark):
    texts = [None, "", "?!", LONG_TEXT[-99:], LONG_TEXT[-99:], generate_text("odd", 30)]
    benchmark = items(spark, texts, [1, 2, 3, 4, 4, None])
    results = run_on_edge_cases(spark, partial(with_leaks, items=benchmark), "leaks")
    assert results["null"] == results["empty"] == results["blank"] == ([],)
    assert (results["long"], results["plain"]) == (
        ([(4, 249_980, 1.0)],),
        ([(None, 0, 1.0)],),
    )
    assert (
        with_leaks(documents(spark, ["some text"]), items(spark, [])).first().leaks
        == []
    )
