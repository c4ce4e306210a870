"""Tests for the metric-space similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tarnhouse.llm import neighbourhoods
from tarnhouse.llm.arrays import RaggedArray, sizes_to_offsets
from tarnhouse.llm.components import find_component_roots
from tarnhouse.llm.near_duplicates import drop_near_duplicates, jaccard_components
from tarnhouse.llm.voronoi import BOTH, LEFT, RIGHT, Cell, JaccardSpace
from tests.llm.samples import LONG_TEXT, documents, apply_random_edits, generate_text
from tests.support.compare import assert_same_rows


def brute_force_near_duplicates(
    texts: list[str], width: int = 5, percent: int = 80
) -> list[tuple]:
    word_lists = [
        re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts
    ]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    components, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * (
            overlap := len(shingles[a] & shingles[b])
        ) >= percent * (len(shingles[a]) + len(shingles[b]) - overlap):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_root, max_root = sorted((components[a], components[b]))
            components = [
                min_root if component == max_root else component
                for component in components
            ]
    return list(zip(range(len(texts)), map(len, shingles), components, degrees))


def make_ragged(rows: list) -> RaggedArray:
    return RaggedArray(
        np.array([value for row in rows for value in sorted(row)], np.int64),
        sizes_to_offsets(list(map(len, rows))),
    )


def make_space(sets: list[set], claims: list[set] | None = None) -> JaccardSpace:
    return JaccardSpace(
        make_ragged(sets), make_ragged(claims or [set()] * len(sets)), 80
    )


@pytest.mark.parametrize("two_sided", [False, True])
@pytest.mark.parametrize("seed", range(8))
def test_recursive_partitioning_finds_each_unclaimed_pair_exactly_once(seed, two_sided):
    rng = random.Random(seed)
    starts = [rng.randrange(40 + 20 * seed) for _ in range(300)]
    sets = [set(range(start, start + rng.randint(60, 80))) for start in starts]
    claims = [set(rng.sample(range(4), rng.randrange(3) * (seed % 2))) for _ in sets]
    sides = np.array([rng.choice([LEFT, RIGHT]) if two_sided else BOTH for _ in sets])
    edge_batches = make_space(sets, claims).links(Cell(np.arange(len(sets)), sides))
    actual = [
        tuple(sorted(pair))
        for left_ids, right_ids in edge_batches
        for pair in zip(left_ids.tolist(), right_ids.tolist())
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
        and not claims[a] & claims[b]
        and (sides[a] != sides[b]) == two_sided
    ]


def test_pivot_partitioning_prunes_all_comparisons_for_tight_distant_clusters():
    sets = [
        set(range(1_000 * (n % 4), 1_000 * (n % 4) + 100)) | {-n - 1}
        for n in range(400)
    ]
    cells = (
        make_space(sets)
        .divide(Cell(np.arange(400), np.full(400, BOTH)), np.arange(8))
        .values()
    )
    assert sum(cell.n_pairs for cell in cells) == 0


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    """Return loose and tight duplicate clusters, sliding windows, a frequent passage, threshold ties and short texts."""
    loose_base = generate_text("base", 150)
    tight_base = generate_text("tight", 300)
    shared_passage = generate_text("hot", 60)
    chain_words = generate_text("drift", 400).split()
    texts = [apply_random_edits(loose_base, n, n % 5) for n in range(120)] + [
        apply_random_edits(tight_base, n, 1) for n in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 3)]
    texts += [f"{generate_text(n, n % 30)} {shared_passage}" for n in range(90)] + [
        generate_text(n, 40) for n in range(200, 240)
    ]
    texts += [
        " ".join(generate_text("tie", 104).split()[:n_words])
        for n_words in (104, 84, 67)
    ]
    texts += [
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "",
        " ",
        "a a a a a",
        "a a a a a a a",
        "a\u00a0b",
        "a b",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, task_shingles, sample_texts",
    [(5, 80, 2_000_000, 2_000), (5, 80, 3_000, 30), (2, 55, 8_000, 0)],
)
def test_join_matches_brute_force_regardless_of_partitioning(
    spark, corpus, monkeypatch, width, percent, task_shingles, sample_texts
):
    monkeypatch.setattr(neighbourhoods, "_SAMPLE_TEXTS", sample_texts)
    actual = jaccard_components(documents(spark, corpus), width, percent, task_shingles)
    assert_same_rows(actual, brute_force_near_duplicates(corpus, width, percent))


def test_edge_case_rows_are_joined_and_deduplicated(spark):
    text = generate_text(1, 20)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, text),
        (None, text),
        (5, LONG_TEXT),
        (6, f"{LONG_TEXT} more"),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    docs = docs.selectExpr(
        "*", "0 AS node", "1 AS picked_id", "int(NULL) AS component_id"
    )
    assert_same_rows(
        jaccard_components(docs),
        [
            (1, 0, 1, 0),
            (2, 0, 2, 0),
            (3, 16, 3, 2),
            (3, 16, 3, 2),
            (4, 16, 3, 2),
            (None, 16, None, 0),
        ]
        + [(5, 249_996, 5, 1), (6, 249_997, 5, 1)],
    )
    assert_same_rows(
        drop_near_duplicates(docs), [(*rows[i], 0, 1, None) for i in (0, 1, 2, 5, 6)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_component_roots_for_shuffled_chain_and_star_with_max_id_hub(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, node) for node in range(100, 400))]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    ).coalesce(2)
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 400), 999)
    ]
    assert_same_rows(find_component_roots(edges_df), expected)
