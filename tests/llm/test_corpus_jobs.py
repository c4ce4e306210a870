"""Test the built-in corpus jobs and the pipeline on the sample tables and a small corpus with injected bad records."""

from __future__ import annotations

import zlib
from unittest.mock import Mock

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tarnhouse.llm import queries
from tarnhouse.llm.tokens import tokenizer_path
from tests.llm.samples import LONG_TEXT, documents, apply_random_edits, generate_text
from tests.support.compare import Tables, assert_matches_sql, assert_same_rows
from tests.support.fixtures import get_data_folder


@pytest.fixture(scope="module")
def sample():
    return Tables(get_data_folder("sf0.01"))


@pytest.fixture(scope="module")
def token_ids(sample):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    return {
        doc.doc_id: tokenizer.encode(doc.text, add_special_tokens=False).ids
        for doc in sample.rows("documents")
    }


@pytest.mark.parametrize(
    "query, label",
    [(queries.score_toxicity, "toxic"), (queries.score_quality, "quality")],
)
def test_holdout_accuracy_meets_threshold(spark, sample, query, label):
    scored = {row.doc_id: row for row in query(spark, sample.folder).collect()}
    assert len(scored) == len(sample.rows("documents"))
    held_out = [row for row in sample.rows("labels") if scored[row.doc_id].held_out]
    assert sum(
        scored[row.doc_id].predicted == getattr(row, label) for row in held_out
    ) >= 0.95 * len(held_out)


def test_token_counts_match_tokenizer(spark, sample, token_ids):
    sizes = [
        (doc.doc_id, len(doc.text.encode()), len(token_ids[doc.doc_id]))
        for doc in sample.rows("documents")
    ]
    assert_same_rows(
        queries.count_tokens(spark, sample.folder),
        [(*row, row[-1] > 2_048) for row in sizes],
    )


def test_packed_chunk_checksums_match_token_ids(spark, sample, token_ids):
    chunks = queries.pack_sequences(spark, sample.folder).collect()
    for chunk in chunks:
        ids = [*token_ids[chunk.doc_id], 1][chunk.start :][: chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in ids)
        )
    n_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert (
        sum(chunk.length for chunk in chunks)
        == n_tokens
        > 0.99 * 2_048 * len({c.sequence_id for c in chunks})
    )


def test_near_duplicate_components_match_reference_sql(spark, sample):
    assert_matches_sql(
        queries.link_near_duplicates(spark, sample.folder),
        sample,
        queries.JACCARD_COMPONENTS_SQL,
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample):
    _, expected = sample.sql(
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    assert_same_rows(
        queries.find_benchmark_leaks(spark, sample.folder)
        .where("contaminated")
        .select("doc_id"),
        expected,
    )


def write_corpus(spark, folder, texts: list, ids: list, labels: list) -> str:
    docs = documents(spark, texts, ids).selectExpr(
        "*", "string(NULL) AS lang", "1 AS score", "2 AS leaks"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    documents(spark, [generate_text("item", 30)]).toDF("item_id", "text").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_its_injected_records(spark, tmp_path):
    # The spam and insults are synthetic.
    clean = [generate_text(n, 60 + n) for n in range(150)] + [LONG_TEXT]
    injected_by_stage = {
        "quality": [
            generate_text(-n, 80).upper().replace(" ", "!! ") for n in range(1, 40)
        ]
        + [None, ""],
        "toxicity": [
            f"{generate_text(n, 50)} nitwit {generate_text(-n, 30)} dullard"
            for n in range(200, 240)
        ],
        "near_duplicates": [clean[0], clean[0], apply_random_edits(clean[149], 0, 1)],
        "decontamination": [
            f"{generate_text('before', 40)} {generate_text('item', 30)}"
        ],
    }
    rows = list(
        enumerate(
            (category, text)
            for category, texts in {"clean": clean, **injected_by_stage}.items()
            for text in texts
        )
    )
    labels = [
        (doc_id, int(category != "quality"), int(category == "toxicity"))
        for doc_id, (category, _) in rows
    ]
    labels += [(None, 1, 1), (0, None, None)]
    rows.append(rows[5])
    folder = write_corpus(
        spark,
        tmp_path,
        [text for _, (_, text) in rows],
        [doc_id for doc_id, _ in rows],
        labels,
    )

    docs, remaining_categories = spark.read.parquet(f"{folder}/documents.parquet"), {
        "clean",
        *injected_by_stage,
    }
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        columns, docs, remaining_categories = (
            docs.columns,
            spark.read.parquet(f"{folder}/{name}"),
            remaining_categories - {name},
        )
        assert {row.doc_id for row in docs.select("doc_id").collect()} == {
            doc_id for doc_id, (category, _) in rows if category in remaining_categories
        }
        assert docs.columns == columns or name == "packing"
    assert docs.where("start = 0").count() == len(clean)


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )


def test_pipeline_resumes_at_failed_stage_and_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch
):
    def fail_on_write(spark, docs, folder):
        return docs.where("assert_true(doc_id < 0, 'stopped') IS NULL")

    folder = get_data_folder("sf0.001")
    stages = {name: Mock(wraps=stage) for name, stage in corpus_pipeline.STAGES}
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        list({**stages, "near_duplicates": fail_on_write}.items()),
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main([folder, str(tmp_path)])

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))
    results = corpus_pipeline.run_and_persist(spark, folder, str(tmp_path))
    assert [stage.call_count for stage in stages.values()] == [1] * len(stages)
    assert_same_rows(results["packing"].read(), corpus_pipeline.run(spark, folder))
