"""Tests for column function edge cases that the source tables do not cover."""

from __future__ import annotations

import html
import json
import time
from decimal import Decimal
from html.entities import html5

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnhouse.functions import extended_json, markup, numbers
from tarnhouse.functions.json_layout import indent_json_strings
from tests.support.compare import assert_same_rows

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('a"\\{[,: '), children, max_size=3),
)


@settings(deadline=None, database=None)
@given(JSON_VALUES, st.sampled_from([None, 0, "\t"]))
def test_indent_json_matches_json_dumps(value, indent):
    [text] = indent_json_strings([json.dumps(value, indent=indent, ensure_ascii=False)])
    assert text == json.dumps(value, indent=4, ensure_ascii=False)


def test_indent_json_preserves_literals():
    [text] = indent_json_strings([' {"a":1.10,"a":1E400,"\\u00e9":[ ]} '])
    assert text == '{\n    "a": 1.10,\n    "a": 1E400,\n    "\\u00e9": []\n}'


def test_decodes_all_named_html_entities(spark):
    texts = [f"a&{name}b" for name in html5 if name.endswith(";")]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    decoded_df = df.select("text", markup.decode_entities(F.col("text")))
    assert_same_rows(decoded_df, [(text, html.unescape(text)) for text in texts])


def test_extended_json_adds_type_wrappers_at_any_depth(spark):
    df = spark.sql("""
        SELECT 'ab' AS _id, X'01' AS bytes, CAST(NULL AS date) AS never,
            map('k', array(named_struct('price', 1.50BD, 'at', TIMESTAMP '2024-03-10 03:30:00.1239+01:00'))) AS deep
    """)
    assert json.loads(
        df.select(extended_json.to_extended_json(df.schema)).first()[0]
    ) == {
        "_id": {"$oid": "ab"},
        "bytes": {"$binary": {"base64": "AQ==", "subType": "00"}},
        "never": None,
        "deep": {
            "k": [
                {
                    "price": {"$numberDecimal": "1.50"},
                    "at": {"$date": "2024-03-10T02:30:00.123Z"},
                }
            ]
        },
    }


def test_parse_amount_handles_extreme_exponents(spark):
    df = spark.createDataFrame(
        [("1e-999999999",), ("0e999999999",), ("1e999999999",)], "text string"
    )
    assert_same_rows(
        df.select(numbers.parse_amount(F.col("text"))),
        [(Decimal("0.00"),)] * 2 + [(None,)],
    )


def test_pages_with_unclosed_tags_parse_in_linear_time(spark):
    # These pages are intentionally malformed. Scanning to the end of the page for each tag would take minutes.
    pages_df = spark.createDataFrame(
        [(tag * 50_000,) for tag in ("<a ", "<a", "<a x=", "<title>")], "page string"
    )
    page, start_time = F.col("page"), time.monotonic()
    parsed = pages_df.select(
        markup.links(page),
        markup.inner_html(page, "title"),
        markup.strip_tags(page).isNotNull(),
    )
    assert_same_rows(parsed, [([], None, True)] * 4)
    assert time.monotonic() - start_time < 30
