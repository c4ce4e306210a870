"""Tests for the array helpers against pure-Python reference implementations."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnhouse.llm.arrays import HashTable, mix
from tarnhouse.llm.tasks import SLICE_BYTES, slice_by_bytes
from tarnhouse.llm.words import FOLD_ASCII_CASE, hash_shingles, split_terms, split_words

TEXTS = st.lists(
    st.none() | st.text("abAB é\u00a0\x00\t\n\x0b漢", max_size=60), max_size=8
)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashes_match_iff_words_match(texts, width):
    actual = hash_shingles(
        split_words(pa.array(texts, pa.string()), FOLD_ASCII_CASE).hashes(), width
    )
    expected = []
    for row, text in enumerate(texts):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        assert (len(actual[row]), len(actual.distinct()[row])) == (
            len(shingles),
            len(set(shingles)),
        )
        expected += shingles
    hashes = actual.values.tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_split_terms_lowercases_and_strips_unicode_punctuation():
    terms = split_terms(pa.array(["«ÉTÉ»\u00a0it’s—2x。漢字, Straße!"]))
    assert terms.strings(np.arange(len(terms.starts))) == [
        "été",
        "it",
        "s",
        "2x",
        "漢字",
        "straße",
    ]


def test_full_hash_table_finds_only_stored_keys_and_rejects_inserts():
    table = HashTable(1_024)
    keys = mix(np.arange(2_000))
    table.put(keys[:1_000], np.arange(1_000))
    table.put(np.arange(24, dtype=np.uint64), np.arange(24))
    assert table.get(keys).tolist() == [*range(1_000), *[-1] * 1_000]
    assert table.get(np.arange(25, dtype=np.uint64)).tolist() == [*range(24), -1]
    with pytest.raises(OverflowError):
        table.put(keys[-1:], np.arange(1))


def test_slices_cover_all_texts_within_size_limits():
    texts = pa.array(
        ["x" * 300_000] * 9 + ["x" * 3 * SLICE_BYTES, None] + [""] * 40_000
    )
    batches = [texts[row_slice] for row_slice in slice_by_bytes(texts)]
    assert pa.concat_arrays(batches) == texts
    assert all(
        batch[1:].nbytes <= SLICE_BYTES and len(batch) < 20_000 for batch in batches
    )
