"""Test HTML block parsing, sum-product inference against enumeration, and extraction from unseen synthetic pages."""

from __future__ import annotations

import random
from functools import partial
from itertools import product

import numpy as np
import pytest

from tarnhouse.llm.dom import parse_blocks
from tarnhouse.llm.extraction import fit_extractor, with_main_text
from tarnhouse.llm.tree_crf import ForestFeatures, Forest, TreeCrf
from tests.llm.samples import LONG_TEXT, run_on_edge_cases, documents, generate_text

LABELLED_SCHEMA = "html string, main_text string"


def page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title, *paragraphs = (
        generate_text((seed, i), rng.randint(2, 60)) for i in range(rng.randint(2, 7))
    )
    boilerplate = [generate_text((seed, -i), rng.randint(3, 60)) for i in range(1, 5)]
    html = f"""<nav><a href="/">{boilerplate[0]}</a></nav><div class="{rng.choice(["ad", "cookie"])}">{boilerplate[1]}</div>
        <article><h1>{title}</h1>{"".join(f"<p>{text}" for text in paragraphs)}
        <section id="comments"><p>{boilerplate[2]}</section></article><footer><p>{boilerplate[3]}</p></footer>"""
    return html, "\n\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(
        spark.createDataFrame(
            [*map(page, range(40)), (None, "x"), ("", ""), page(0)], LABELLED_SCHEMA
        )
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<P>a<B>b</B>  c\n d<p>e", ["ab c d", "e"]),
        (
            "&lt;p&gt; &amp;amp; &#x41;&#66;&nbsp;&copy &bogus; 1 < 2",
            ["<p> &amp; AB © &bogus; 1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p><!--"</SCRIPT >a<!-- <p>b --><style>p{}</style>c',
            ["ac"],
        ),
        ('<p title="a>b" class=x>c<br>d<br> <br/>e</p>f', ["c d", "e", "f"]),
        (
            'a<span hidden>b<span>c</span>d</span><button>e</button><svg/>f<p style="display: none">g',
            ["af"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul></div></body>e", ["a", "b", "c", "d", "e"]),
        ('a<p>b<a href="cut off', ["a", "b"]),
        ("a<script>never closed<p>b", ["a"]),
        (f"&#{'9' * 5_000};", ["\ufffd"]),
    ],
)
def test_parses_blocks_from_valid_and_malformed_html(html, blocks):
    assert [node.text for node in parse_blocks(html) if node.text] == blocks


def test_sum_product_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, 4, -1, -1, 7])
    features = ForestFeatures(
        Forest(parents, np.array([0, 1, 2, 2, 1, 2, 0, 0, 1])),
        np.eye(9),
        rng.integers(2, size=9),
    )
    crf = TreeCrf(rng.normal(size=9), rng.normal(size=(2, 2, 2)))
    children = np.flatnonzero(parents >= 0)
    labels = np.array(list(product((0, 1), repeat=9)))
    parent_labels = labels[:, parents[children]]
    child_labels = labels[:, children]
    weights = np.exp(
        labels @ crf.node_weights
        + crf.pair_weights[features.kinds[children], parent_labels, child_labels].sum(
            axis=1
        )
    )

    marginals, pair_marginals = crf.marginals(features)
    assert marginals == pytest.approx(weights @ labels / weights.sum())
    assert pair_marginals[children, 1, 0] == pytest.approx(
        weights @ (parent_labels > child_labels) / weights.sum()
    )


def test_extracts_full_main_text_from_unseen_deeply_nested_and_long_pages(spark, model):
    pages = [
        *map(page, range(100, 140)),
        (f"<nav>menu</nav><article><p>{LONG_TEXT}", LONG_TEXT),
    ]
    pages += [("<div>" * 3_000 + page(7)[0], page(7)[1]), ("<a " * 50_000, "")]
    rows = with_main_text(
        documents(spark, [html for html, _ in pages]), model, html="text"
    ).collect()
    assert [row.text for row in rows] == [main_text for _, main_text in pages]


def test_main_text_extraction_handles_edge_cases(spark, model):
    results = run_on_edge_cases(
        spark, partial(with_main_text, model=model, html="text", output="main"), "main"
    )
    assert results["null"] == results["empty"] == results["blank"] == ("",)


def test_untrained_model_extracts_empty_text(spark):
    untrained = fit_extractor(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        with_main_text(documents(spark, [page(1)[0]]), untrained, html="text")
        .first()
        .text
        == ""
    )
