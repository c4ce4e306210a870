"""Tests for process memory retained after fitting a model or loading a tokenizer."""

from __future__ import annotations

import pickle
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tarnhouse.llm.memory import release_memory, releases_memory
from tarnhouse.llm.quality import fit_quality
from tarnhouse.llm.queries import TOKENIZER
from tarnhouse.llm.tokens import build_token_lookup, tokenizer_path
from tarnhouse.llm.toxicity import fit_toxicity
from tests.llm.samples import WORDS, documents, generate_text


def get_rss_mb() -> float:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1_024
    )


def test_releases_memory_retains_only_the_return_value():
    @releases_memory
    def allocate() -> list[bytes]:
        pa.repeat(1, 8 << 20)
        return [bytes([n % 256]) * 32_768 for n in range(2_000)][49::50]

    # Warm up before taking the baseline: Arrow imports pandas on its first value conversion.
    pa.repeat(1, 1)
    release_memory()
    baseline_mb = get_rss_mb()
    result = allocate()
    assert get_rss_mb() - baseline_mb < 16
    assert len(result) == 40


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_fit_releases_training_sample_memory(spark, fit):
    docs = documents(spark, [generate_text(n, 1_000) for n in range(1_000)])
    fit(docs, docs.selectExpr("doc_id", "doc_id % 2 AS label"), "label", n_steps=1)
    after_fit_mb = get_rss_mb()
    release_memory()
    assert after_fit_mb - get_rss_mb() < 8


def test_discarded_lookups_do_not_leak_cached_words(spark):
    pickled = cloudpickle.dumps(
        build_token_lookup(documents(spark, []), tokenizer_path(TOKENIZER))
    )
    texts = pa.array(
        [" ".join(first + second for second in WORDS) for first in WORDS[:30]]
    )
    rss_samples = []
    for _ in range(8):
        pickle.loads(pickled).counts(texts)
        release_memory()
        rss_samples.append(get_rss_mb())
    assert rss_samples[-1] - rss_samples[1] < 16
