"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its result is
materialized as Parquet, so losing an executor only requires recomputing part of one stage. The classifiers
are trained on the labelled documents in the input directory, regardless of what earlier stages filtered out.

Every stage processes the full text and returns no rows for empty input. The filters preserve all columns, regardless
of their names or null values, and treat duplicate rows identically until deduplication keeps one of them.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm.decontamination import with_leaks
from tarnhouse.llm.near_duplicates import drop_near_duplicates
from tarnhouse.llm.quality import fit_quality, with_quality
from tarnhouse.llm.queries import (
    GOOD_FROM,
    TOXIC_FROM,
    build_packing_plan,
    load_training_tables,
)
from tarnhouse.llm.tasks import unique_column_name
from tarnhouse.llm.toxicity import fit_toxicity, with_toxicity
from tarnhouse.session import build_session, materialize_as_table
from tarnhouse.sources.tables import load_for_parsing, load_table
from tarnhouse.storage.datasets import Dataset


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, including those with null or empty text."""
    score_col = unique_column_name(docs, "score")
    scored_df = with_quality(
        docs, fit_quality(*load_training_tables(spark, sf_dir)), output=score_col
    )
    return scored_df.where(F.col(score_col) >= GOOD_FROM).drop(score_col)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Rows with null or empty text are kept."""
    score_col = unique_column_name(docs, "score")
    scored_df = with_toxicity(
        docs, fit_toxicity(*load_training_tables(spark, sf_dir)), output=score_col
    )
    return scored_df.where(F.col(score_col) < TOXIC_FROM).drop(score_col)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Rows with null or empty text are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        with_leaks(docs, load_table(spark, sf_dir, "benchmark"), output=leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null or empty text yields only the end-of-document token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Filters preserve every column, and empty input returns no rows."""
    docs = load_for_parsing(spark, sf_dir, "documents", "doc_id")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def run_and_persist(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, Dataset]:
    """Run all stages, persist each result under `output`, and return the datasets keyed by stage name.

    Completed stages are skipped, so an interrupted run resumes where it stopped. Use a different `output`
    whenever the input changes.
    """
    docs = load_for_parsing(spark, sf_dir, "documents", "doc_id")
    datasets = {name: Dataset(spark, output, name) for name, _ in STAGES}
    for name, stage in STAGES:
        docs = (
            datasets[name].read()
            if datasets[name].exists()
            else datasets[name].overwrite(stage(spark, docs, sf_dir))
        )
    return datasets


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's name, row count and output location."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="the folder for each stage's result; give it again to resume a stopped run",
    )
    args = parser.parse_args(argv)
    for name, dataset in run_and_persist(
        build_session(), args.tables, args.output
    ).items():
        print(name, dataset.read().count(), dataset.location(), sep="\t")


if __name__ == "__main__":
    main()
