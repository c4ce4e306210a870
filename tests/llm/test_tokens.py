"""Tests for token lookup against the reference tokenizer, and round-trip tests for sequence packing."""

from __future__ import annotations

from functools import partial
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tarnhouse.llm.cutting_stock import (
    find_best_pattern,
    plan_patterns,
    solve_relaxation,
)
from tarnhouse.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from tarnhouse.llm.queries import TOKENIZER
from tarnhouse.llm.tokens import build_token_lookup, tokenizer_path, with_token_counts
from tests.llm.samples import LONG_TEXT, run_on_edge_cases, documents, generate_text
from tests.support.compare import assert_same_rows
from tests.support.standins import fail_first_task_attempts

EDGE_CASE_FRAGMENTS = [
    *"aJ'sİΣß7.,;!?|<= \n\u00a0\u0085\x1c\x00\u030c\u0338漢😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'re",
    "the",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def lookup(spark):
    """Build a lookup small enough that most words miss the table and the cache resets frequently."""
    docs = documents(spark, [generate_text(1, 900), "the the"])
    return build_token_lookup(
        docs, tokenizer_path(TOKENIZER), table_size=20, cache_size=50
    )


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=30),
        max_size=6,
    )
)
@settings(deadline=None, max_examples=400)
def test_lookup_matches_tokenizer_ids(lookup, encode, texts):
    ids, counts = (
        method(pa.array(texts, pa.string())) for method in (lookup.ids, lookup.counts)
    )
    assert [ids[row].tolist() for row in range(len(texts))] == list(map(encode, texts))
    assert counts.tolist() == ids.sizes.tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_lookup_matches_whitespace_preserving_tokenizers_in_spark_tasks(spark, name):
    fragments = [*EDGE_CASE_FRAGMENTS, *" " * 12, *"\t\u1680\u2003\u205f\u3000\u2581"]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(3_000)] + [
        generate_text(1, 900)
    ]
    docs = documents(spark, texts)
    path = tokenizer_path(name)
    if name.endswith(".model"):
        expected = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        expected = [
            encoding.ids
            for encoding in Tokenizer.from_file(path).encode_batch(
                texts, add_special_tokens=False
            )
        ]
    chunks = tokenize_and_chunk(
        docs,
        build_token_lookup(docs, path, table_size=20, cache_size=50),
        10**6,
        end_id=1,
    )
    assert [
        np.frombuffer(chunk.ids, "<u4")[:-1].tolist()
        for chunk in chunks.orderBy("doc_id").collect()
    ] == expected


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    vocabulary = {
        token: token_id for token_id, token in enumerate(["a", " ", "t", "a ", "a t"])
    }
    Tokenizer(BPE(vocabulary, [("a", " "), ("a ", "t")])).save(
        str(tmp_path / "phrases.json")
    )
    with pytest.raises(ValueError, match="reach across words"):
        build_token_lookup(documents(spark, []), str(tmp_path / "phrases.json"))


def test_token_counts_for_edge_case_rows(spark, lookup, encode):
    actual = run_on_edge_cases(
        spark, partial(with_token_counts, lookup=lookup), "n_tokens"
    )
    assert actual["null"] == actual["empty"] == actual["blank"] == (0,)
    assert actual["long"] == (len(encode(LONG_TEXT)),)


@given(st.lists(st.floats(-1, 1), min_size=1, max_size=7))
@settings(deadline=None)
def test_knapsack_matches_brute_force(prices):
    sizes = np.arange(1, len(prices) + 1)
    patterns = np.array(
        list(product(*(range(len(prices) // size + 1) for size in sizes)))
    )
    best_pattern = find_best_pattern(np.array(prices))
    assert best_pattern @ sizes <= len(prices)
    assert best_pattern @ prices == pytest.approx(
        (patterns[patterns @ sizes <= len(prices)] @ prices).max()
    )


@given(st.lists(st.integers(0, 5) | st.integers(0, 10**11), min_size=1, max_size=24))
@settings(deadline=None)
def test_rounded_patterns_fit_capacity_and_meet_demand_exactly(counts):
    demand = np.array(counts)
    patterns, n_bins = plan_patterns(demand)
    assert (n_bins @ patterns == demand).all()
    assert (patterns @ np.arange(1, len(demand) + 1) <= len(demand)).all()
    assert n_bins.sum() <= solve_relaxation(demand, 1e-5)[1].sum() + len(demand)


def test_column_generation_finds_the_optimum_where_greedy_packing_does_not():
    # First-fit decreasing pairs 51 with 27 and needs 11,000 bins. Patterns 51+26+23 and 27+27+23+23 have no waste.
    demand = np.bincount([50, 26, 25, 22, 22], minlength=100) * 6_000
    assert plan_patterns(demand)[1].sum() == 9_000


def test_packing_round_trips_all_tokens_with_little_padding(spark, lookup, encode):
    texts = [generate_text(n, n * 7 % 90) for n in range(400)] + [
        None,
        "",
        generate_text("long", 5_000),
        *["the same"] * 200,
    ]
    doc_ids = [*range(403), *[7] * 199, None]
    docs = documents(spark, texts, doc_ids).selectExpr("*", "0 AS start", "0 AS ids")
    packed = pack_pieces(
        tokenize_and_chunk(docs, lookup, 128, end_id=1).selectExpr(
            "*", "'x' AS offset", "'y' AS size"
        ),
        128,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 128, pad_id=9).collect()
    }

    unpacked = []
    token_counts = dict.fromkeys(sequences, 0)
    for chunk in packed.orderBy("offset").collect():
        assert (chunk.offset, chunk.size) == (token_counts[chunk.sequence_id], "y")
        token_counts[chunk.sequence_id] += chunk.length
        chunk_tokens = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset :
        ][: chunk.length]
        unpacked.append(
            (chunk.doc_id, chunk.start, chunk.doc_tokens, chunk_tokens.tolist())
        )
    encoded_docs = [
        (doc_id, [*encode(text), 1]) for doc_id, text in zip(doc_ids, texts)
    ]
    expected = [
        (doc_id, start, len(tokens), tokens[start : start + 128])
        for doc_id, tokens in encoded_docs
        for start in range(0, len(tokens), 128)
    ]
    assert sorted(unpacked, key=repr) == sorted(expected, key=repr)
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(token_counts.values()) <= 128 and sum(
        token_counts.values()
    ) > 0.99 * 128 * len(sequences)


def test_packing_is_deterministic_across_task_retries_and_partitioning(spark, lookup):
    docs = documents(spark, [generate_text(n, n % 50) for n in range(200)])
    inputs = docs.coalesce(1), fail_first_task_attempts(docs)
    assert_same_rows(
        *(pack_pieces(tokenize_and_chunk(df, lookup, 64, 1), 64) for df in inputs)
    )


@pytest.mark.parametrize("n_ids, padded", [(4, [5] * 4), (3, [5] * 3 + [9] * 5)])
def test_sequences_are_padded_unless_length_is_a_power_of_two(spark, n_ids, padded):
    chunks = spark.sql(
        f"SELECT 0 AS sequence_id, 0 AS offset, {n_ids} AS length, X'{'05000000' * n_ids}' AS ids"
    )
    assert (
        np.frombuffer(
            assemble_sequences(chunks, 8, pad_id=9).first().ids, "<u4"
        ).tolist()
        == padded
    )


def test_packing_handles_empty_input_and_rejects_oversized_chunks(spark, lookup):
    assert (
        pack_pieces(
            tokenize_and_chunk(documents(spark, []), lookup, 128, 1), 128
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 128"):
        pack_pieces(spark.sql("SELECT 129 AS length"), 128)
