"""Language-independent DOM node features for the content extraction model."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np

from tarnhouse.llm.arrays import sizes_to_offsets
from tarnhouse.llm.dom import TEXT_NODE_TAG, Node
from tarnhouse.llm.tree_crf import ForestFeatures, Forest

# Tags grouped into kinds by similar role. All other tags share one additional kind.
_KINDS = (
    TEXT_NODE_TAG,
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "li dt dd",
    "ul ol dl",
    "blockquote pre",
    "td th",
    "figure figcaption",
)
N_KINDS = len(_KINDS) + 1
_KIND_OF_TAG = {tag: kind for kind, tags in enumerate(_KINDS) for tag in tags.split()}

ARTICLE, CONTENT, HEADER, CHROME, COMMENTS, LANDMARK = (1 << bit for bit in range(6))

# Semantic cues inferred from tag names and from common keywords in class, id and role attributes.
_TAG_CUES = {
    ARTICLE: "article",
    CONTENT: "main",
    LANDMARK: "h1 main",
    HEADER: "header",
    CHROME: "aside dialog footer form menu nav",
}
_NAME_CUES = {
    CONTENT: "article blog body content entry main post prose story text",
    HEADER: "head header masthead top topbar",
    CHROME: (
        "ad ads adsbygoogle adsense advert alert aside author banner bio bottom breadcrumb breadcrumbs "
        "byline complementary consent contentinfo cookie cookies copyright cta dialog disclaimer foot footer gdpr "
        "legal login menu meta modal nav navbar navigation newsletter notice overlay pager pagination paywall popular "
        "popup promo rail recommended related search share sharing side sidebar signup social sponsor sponsored "
        "subscribe tags teaser toolbar trending widget"
    ),
    COMMENTS: "comment comments discussion disqus feedback replies reply respond responses thread",
}
_CUE_OF_NAME = {
    name: cue for cue, names in _NAME_CUES.items() for name in names.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Keywords that are unambiguous even as substrings, such as in "commentlist".
_LONG_NAME = re.compile(
    "adsbygoogle|advert|breadcrumb|comment(?!ary)|cookie|footer|sidebar"
)
_LENGTH_STEPS = (0, 20, 60, 150, 400)


def extract_page_features(pages: list[list[Node]]) -> ForestFeatures:
    """Build a forest from the pages' nodes, preserving their order, and compute each node's features."""
    nodes = list(chain.from_iterable(pages))
    sizes = [len(page) for page in pages]
    cues_by_name = {
        key: _cue_bitmask(*key) for key in {(node.tag, node.names) for node in nodes}
    }
    rows = [
        (
            parent,
            depth,
            _KIND_OF_TAG.get(tag, N_KINDS - 1),
            cues_by_name[tag, names],
            len(text),
            n_link_chars,
        )
        for parent, depth, tag, names, text, n_link_chars in nodes
    ]
    parents, depths, kinds, cues, n_chars, n_link_chars = (
        np.array(rows, np.int64).reshape(-1, 6).T
    )
    forest = Forest(
        np.where(
            parents < 0, -1, parents + np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
        ),
        depths,
    )
    is_text = kinds == _KIND_OF_TAG[TEXT_NODE_TAG]
    block_idx = np.where(is_text, forest.parents, np.arange(len(nodes)))

    total_chars = forest.sum_below(n_chars)
    non_link_chars = forest.sum_below(n_chars - n_link_chars)
    link_density = (total_chars - non_link_chars) / np.maximum(total_chars, 1)
    # A wrapper such as <div class="with-sidebar"> contains the article itself, so ignore its boilerplate cues.
    is_wrapper = (forest.sum_below(cues & LANDMARK) > 0) & (
        2 * non_link_chars > forest.at_root(non_link_chars)
    )
    cues = np.where(is_wrapper, cues & ~(HEADER | CHROME | COMMENTS), cues)

    columns = [
        np.ones(len(nodes)),
        *(kinds[block_idx] == kind for kind in range(1, N_KINDS)),
        *(total_chars > threshold for threshold in _LENGTH_STEPS),
        link_density,
        link_density > 0.7,
        link_density[forest.parents[block_idx]],
        *_position_features(forest, cues, kinds[block_idx], n_chars - n_link_chars),
    ]
    features = np.column_stack(columns).astype(np.float32)
    # Text nodes and elements use separate weights.
    return ForestFeatures(
        forest,
        np.hstack([features * is_text[:, None], features * ~is_text[:, None]]),
        kinds,
    )


def _position_features(
    forest: Forest,
    cues: np.ndarray,
    block_kinds: np.ndarray,
    non_link_chars: np.ndarray,
) -> list:
    """Compute features from each node's inherited cues and position relative to candidate article containers."""
    inherited_cues = forest.inherit(cues)
    is_in_body = inherited_cues & (ARTICLE | CONTENT) > 0
    is_boilerplate = (inherited_cues & (CHROME | COMMENTS) > 0) | (
        (inherited_cues & HEADER > 0) & ~is_in_body
    )
    is_headline = (block_kinds == _KIND_OF_TAG["h1"]) & ~is_boilerplate
    node_content_chars = np.where(is_boilerplate, 0, non_link_chars)
    content_chars = forest.sum_below(node_content_chars)
    # Attribute text in a paragraph, or in any block with no other children, to that block's parent.
    is_paragraph = np.isin(
        block_kinds, [_KIND_OF_TAG[tag] for tag in ("p", "h1", "h2", "pre")]
    )
    is_paragraph |= (
        np.bincount(forest.parents, minlength=len(cues))[forest.parents] == 1
    )
    containers = np.where(is_paragraph, forest.parents[forest.parents], forest.parents)
    contains_article = (forest.sum_below(is_headline) > 0) & (
        2 * content_chars > forest.at_root(content_chars)
    )
    candidate_masks = [
        forest.is_largest(np.bincount(containers, node_content_chars, len(cues))),
        forest.is_largest(np.where(cues & ARTICLE > 0, content_chars, 0)),
        forest.is_largest(np.where(cues & CONTENT > 0, content_chars, 0)),
        forest.is_largest(np.where(contains_article, np.arange(len(cues)), 0)),
    ]
    columns = [
        inherited_cues & cue > 0 for cue in (ARTICLE, CONTENT, HEADER, CHROME, COMMENTS)
    ]
    columns += [
        is_boilerplate,
        is_headline,
        content_chars > 0,
        content_chars / np.maximum(forest.at_root(content_chars), 1),
    ]
    for is_candidate in candidate_masks:
        is_inside = forest.inherit(is_candidate)
        has_candidate = forest.sum_below(is_candidate) > 0
        columns += [
            is_inside & ~is_boilerplate,
            has_candidate,
            forest.at_root(has_candidate) & ~is_inside & ~has_candidate,
        ]
    return columns


def _cue_bitmask(tag: str, names: str) -> int:
    tag_cues = {cue for cue, tags in _TAG_CUES.items() if tag in tags.split()}
    words = _NAME_WORD.findall(names) + _LONG_NAME.findall(names.lower())
    return sum(tag_cues | {_CUE_OF_NAME.get(word.lower(), 0) for word in words})
