"""Test I-Match signatures against their underlying term sets."""

from __future__ import annotations

import math
from collections import Counter
from functools import partial

from pyspark.sql import functions as F

from tarnhouse.llm.fingerprints import (
    build_lexicon,
    deduplication_key,
    likeness,
    with_fingerprints,
)
from tests.llm.samples import (
    run_on_edge_cases,
    documents,
    apply_random_edits,
    generate_text,
)

CORPUS = [f"the {generate_text(n, 150)} once{n}" for n in range(200)]


def test_deduplication_keys_match_iff_terms_in_idf_range_match(spark):
    reordered = [
        " ".join(reversed(text.upper().split()[1:-1] * 2)) + "!" for text in CORPUS[:20]
    ]
    texts = (
        CORPUS
        + reordered
        + [apply_random_edits(text, 0, 2) for text in CORPUS[:20]]
        + ["the", "unheard of"]
    )
    term_sets = [set(text.lower().rstrip("!").split()) for text in texts]
    doc_frequency = Counter(term for doc_terms in term_sets for term in doc_terms)
    signature_terms = [
        frozenset(
            {term for term in doc_terms if 3 <= doc_frequency[term] <= 15} or doc_terms
        )
        for doc_terms in term_sets
    ]

    docs = documents(spark, texts)
    lexicon = build_lexicon(
        docs, min_idf=math.log(len(texts) / 15.5), max_idf=math.log(len(texts) / 2.5)
    )
    keys = [
        key
        for (key,) in with_fingerprints(docs, lexicon)
        .select(deduplication_key(F.col("fingerprint")))
        .collect()
    ]
    assert (
        len(set(zip(keys, signature_terms)))
        == len(set(keys))
        == len(set(signature_terms))
        <= len(texts) - 20
    )


def test_similarity_decreases_with_edit_count(spark):
    lexicon = build_lexicon(documents(spark, CORPUS))
    versions = documents(
        spark,
        [apply_random_edits(CORPUS[0], 1, n_edits) for n_edits in (0, 3, 20, 75, 152)],
    )
    fingerprinted = with_fingerprints(versions, lexicon).withColumn(
        "text", F.lit(CORPUS[0])
    )
    fingerprinted = with_fingerprints(fingerprinted, lexicon, output="first")
    similarities = [
        value
        for (value,) in fingerprinted.select(
            likeness(F.col("fingerprint"), F.col("first"))
        ).collect()
    ]
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.7 and similarities[-1] < 0.05


def test_fingerprinting_handles_edge_cases(spark):
    def add_fingerprints(df):
        return with_fingerprints(df, build_lexicon(df, min_idf=0))

    results = run_on_edge_cases(spark, add_fingerprints, "fingerprint")
    assert results["null"] == results["empty"] == results["blank"]
    assert len({signatures[0] for (signatures,) in results.values()}) == 3
    similarity_to_empty = partial(likeness, F.lit(results["empty"][0]))
    other_fingerprints = F.lit(results["null"][0]), F.lit(None).cast("array<bigint>")
    assert spark.range(1).select(
        *map(similarity_to_empty, other_fingerprints)
    ).first() == (1, None)
