"""Main-text extraction from web pages using a tree-structured CRF over their DOM blocks."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.dom import parse_blocks
from tarnhouse.llm.learning import SampleLimit, collect_bounded_sample, sampling_key
from tarnhouse.llm.page_features import N_KINDS, extract_page_features
from tarnhouse.llm.tasks import apply_text_udf, broadcast_to_workers, sanitize_text
from tarnhouse.llm.tree_crf import TreeCrf

BLOCK_SEPARATOR = "\n\n"


def fit_extractor(
    labelled: DataFrame,
    bound: SampleLimit = SampleLimit(2_000, 16 << 20),
    penalty: float = 0.5,
    n_steps: int = 120,
) -> TreeCrf:
    """Fit the extractor on a sample of labelled pages, limited in size by `bound`.

    Each page needs `html` and its ground-truth `main_text`, with blocks separated by two newlines. A node is labelled
    as content if it or a descendant matches one of those blocks. Rows with a null in either column are dropped. A model
    fitted on no pages extracts nothing.
    """
    pages = labelled.dropna(subset=["html", "main_text"])
    pages = pages.select(
        sanitize_text("html"), sanitize_text("main_text"), sampling_key("html")
    ).toDF("html", "main_text", "turn")
    downsampled = pages.where(F.col("turn") <= bound.max_rows / max(pages.count(), 1))
    sample = collect_bounded_sample(
        downsampled, F.octet_length("html") + F.octet_length("main_text"), bound
    )

    parsed = [parse_blocks(html) for html in sample["html"].to_pylist()]
    content_blocks = [
        set(text.split(BLOCK_SEPARATOR)) - {""}
        for text in sample["main_text"].to_pylist()
    ]
    is_content = np.array(
        [
            node.text in blocks
            for page, blocks in zip(parsed, content_blocks)
            for node in page
        ]
    )
    features = extract_page_features(parsed)
    return TreeCrf.fit(
        features,
        (features.forest.sum_below(is_content) > 0).astype(int),
        N_KINDS,
        penalty,
        n_steps,
    )


def with_main_text(
    pages: DataFrame, model: TreeCrf, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add an `output` column with the main text of each page, without truncating or shuffling the input.

    Blocks with a content probability above 0.5 are joined in page order with two newlines. Character references are
    decoded and whitespace within a block is collapsed. Null or empty pages yield an empty string, and malformed or
    truncated pages are parsed on a best-effort basis. All rows, including duplicates, and all columns are preserved,
    except that an existing `output` column is replaced. Empty input returns no rows.
    """
    get_model = broadcast_to_workers(pages.sparkSession, model)
    return pages.withColumn(
        output,
        apply_text_udf(
            lambda sources: _extract_main_texts(sources, get_model()), "string", html
        ),
    )


def _extract_main_texts(sources: pa.Array, model: TreeCrf) -> pa.Array:
    parsed = [parse_blocks(html) for html in sources.to_pylist()]
    features = extract_page_features(parsed)
    nodes = list(chain.from_iterable(parsed))
    marginals, _ = model.marginals(features)
    blocks = [[] for _ in parsed]
    for node in np.flatnonzero(marginals > 0.5).tolist():
        if nodes[node].text:
            blocks[features.forest.tree_of[node]].append(nodes[node].text)
    return pa.array(map(BLOCK_SEPARATOR.join, blocks), pa.string())
