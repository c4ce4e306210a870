"""Predefined corpus jobs. Each takes a session and a directory with `documents`, `labels` and `benchmark` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm.decontamination import with_leaks
from tarnhouse.llm.language_model import fit_language_model, with_pseudo_likelihood
from tarnhouse.llm.learning import is_held_out
from tarnhouse.llm.memory import release_memory
from tarnhouse.llm.near_duplicates import jaccard_components
from tarnhouse.llm.packing import tokenize_and_chunk, pack_pieces
from tarnhouse.llm.quality import fit_quality, with_quality
from tarnhouse.llm.tasks import sanitize_text
from tarnhouse.llm.tokens import build_token_lookup, tokenizer_path, with_token_counts
from tarnhouse.llm.toxicity import fit_toxicity, with_toxicity
from tarnhouse.sources.tables import load_for_parsing, load_table

TOXIC_FROM, GOOD_FROM = 0.5, 0.3
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2_048

# Reference implementation of `link_near_duplicates` in plain DuckDB SQL. Tests compare the two.
JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[n : n + 4] FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS from_id FROM documents
    UNION
    SELECT other_id, from_id FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM documents
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, min(from_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label (score >= 0.5) and holdout flag."""
    model = fit_toxicity(*load_training_tables(spark, sf_dir))
    return _select_predictions(
        with_toxicity(_load_documents(spark, sf_dir), model, output="score"), TOXIC_FROM
    )


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label (score >= 0.3) and holdout flag."""
    model = fit_quality(*load_training_tables(spark, sf_dir))
    return _select_predictions(
        with_quality(_load_documents(spark, sf_dir), model, output="score"), GOOD_FROM
    )


def score_pseudo_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count, pseudo-log-likelihood and perplexity under a model fit on all documents."""
    docs = _load_documents(spark, sf_dir)
    scored_df = with_pseudo_likelihood(docs, fit_language_model(docs))
    return scored_df.select("doc_id", "n_words", "log_likelihood", "perplexity")


def count_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    lookup = build_token_lookup(
        load_table(spark, sf_dir, "documents"), tokenizer_path(TOKENIZER)
    )
    docs = _load_documents(spark, sf_dir).withColumn(
        "n_bytes", F.octet_length(sanitize_text("text")).cast("bigint")
    )
    over_limit = F.col("n_tokens") > SEQUENCE_TOKENS
    return with_token_counts(docs, lookup).select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(_load_documents(spark, sf_dir))


def link_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle count, connected component and link count.

    Two documents are linked when their sets of 5-word shingles have a Jaccard similarity of at least 0.8.
    """
    return jaccard_components(_load_documents(spark, sf_dir))


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity (0 if none match)."""
    return with_leaks(
        _load_documents(spark, sf_dir), load_table(spark, sf_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "coalesce(array_max(leaks.similarity), 0) AS similarity",
        "leaks.item_id AS item_ids",
    )


def load_training_tables(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the documents and their labels, excluding held-out labels."""
    labels = load_table(spark, sf_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return load_table(spark, sf_dir, "documents"), labels


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence, replacing its token ids with a checksum."""
    chunks_df = tokenize_and_chunk(
        docs,
        build_token_lookup(docs, tokenizer_path(TOKENIZER)),
        SEQUENCE_TOKENS,
        END_ID,
    )
    # Only the executors need the tokenizer from here on.
    release_memory()
    checksums_df = chunks_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksums_df, SEQUENCE_TOKENS)


def _load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_for_parsing(spark, sf_dir, "documents", "doc_id")


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    held_out = is_held_out(F.col("doc_id"))
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
