"""Test that input size and nesting depth do not affect results. All input is synthetic, some deliberately malformed."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnhouse.functions import variants
from tarnhouse.operators import text_files
from tarnhouse.operators.json_schema import expand_top_level_fields
from tarnhouse.operators.reshape import with_parsed_json
from tarnhouse.storage import json_arrays, objects
from tarnhouse.subjects import colors, offers
from tests.support.compare import assert_same_rows
from tests.support.standins import write_files

EDGE_CASE_TEXT = st.text('a"\\[]{}, é\x1e')
ELEMENTS = st.recursive(
    st.integers() | EDGE_CASE_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(EDGE_CASE_TEXT, children, max_size=3),
)


def make_single_row_df(spark, sql_expr: str, column_name: str):
    """Build a single-row DataFrame whose text is generated in a task, keeping it out of the query plan."""
    base_df = spark.range(1, numPartitions=1).selectExpr("int(id) AS zero")
    return base_df.selectExpr(f"{sql_expr} AS {column_name}", "'k' AS object_key")


@pytest.mark.parametrize(
    "elements, n_documents",
    [
        (
            """repeat('{"a":"' || repeat('x', 100000 + zero) || '"},', 1400) || '{}'""",
            1_401,
        ),
        ("""'{"a":"' || repeat('x', 21000000 + zero) || '","a":1},{}'""", 2),
        ("""repeat('{"a":', 1100 + zero) || '1' || repeat('}', 1100)""", 1),
    ],
)
def test_large_or_deeply_nested_dump_yields_all_documents(spark, elements, n_documents):
    parsed_df = colors.parse_dumps(
        make_single_row_df(spark, f"'[' || {elements} || ']'", "dump_json")
    )
    assert colors.explode_documents(parsed_df).count() == n_documents


def test_malformed_json_beyond_fast_parser_limits_parses_to_null(spark):
    deep = "[" * 1_100 + "]" * 1_100
    texts = [
        deep[:-1],
        f"{deep},1",
        f'{deep},"a":1',
        f"{deep}]",
        f"[{deep},NaN]",
        f"[{deep},'a']",
        "[" * 500_000,
    ]
    df = with_parsed_json(
        spark.createDataFrame([(text,) for text in [*texts, deep]], "text string"),
        F.col("text"),
    )
    assert_same_rows(df.where("document IS NOT NULL").select("text"), [(deep,)])


def test_duplicate_json_keys_are_allowed_unless_disabled_in_session(spark):
    session = spark.newSession()
    conf_key = "spark.sql.variant.allowDuplicateKeys"
    session.conf.unset(conf_key)
    parsed_df = with_parsed_json(
        session.range(1, numPartitions=1), F.lit('{"a": 1, "a": 2}')
    )
    assert_same_rows(
        parsed_df.select(variants.extract_integer(F.col("document"), "$.a")), [(2,)]
    )
    session.conf.set(conf_key, "false")
    variants.allow_duplicate_keys(session)
    assert session.conf.get(conf_key) == "false"


def test_fields_beyond_max_columns_overflow_into_map(spark):
    records_df = spark.sql(
        """SELECT parse_json(col1) AS record FROM VALUES '{"a":1,"b":[2]}', '{"a":3,"c":"x"}'"""
    )
    assert_same_rows(
        expand_top_level_fields(records_df, "record", max_columns=1),
        [(1, {"b": "[2]"}), (3, {"c": "x"})],
    )


def test_scrape_handles_deeply_nested_html_and_nested_offers(spark):
    lists = "<ul><li>" * 10 + "</li></ul>" * 10
    spans = "<span>a" * 10 + "</span>b" * 10
    inner = '<ol><li class="offer" data-id="2"><a>inner</a></li><li class="offer" data-id="9">never closed</ol>'
    page = f"""<ul><li class="offer" data-id="1"><a>outer</a>{lists}{inner}<span class="seller">{spans}</span></li>
        <li class="offer" data-id="3"></li></ul>"""
    responses = spark.sql(
        "SELECT 1 AS response_id, 0 AS fetched_at, 200 AS http_status, :page AS body",
        {"page": page},
    )
    assert_same_rows(
        offers.scrape(responses).select("slot", "offer_id", "title", "seller"),
        [
            (1, 1, "outer", "a" * 10 + "b" * 10),
            (2, 2, "inner", None),
            (3, 3, None, None),
        ],
    )


@pytest.mark.parametrize("n_records", [12, 40_000])
def test_header_is_found_after_many_empty_lines_in_small_and_large_files(
    spark, tmp_path, n_records
):
    content = ("\ufeff" + "\r\n" * 4_500 + "count\n" + "1234567\n" * n_records).encode()
    files_df = spark.createDataFrame(
        [("a.csv", content)], "file_path string, content binary"
    )
    assert_same_rows(
        text_files.infer_csv_schemas(files_df),
        [("a.csv", 1, "count", n_records, "int")],
    )
    lines_df = text_files.explode_file_lines(files_df)
    line_stats_df = lines_df.selectExpr(
        "min(line_no)", "max(line_no)", "count(DISTINCT line_no)"
    )
    assert_same_rows(line_stats_df, [(4_502, 4_501 + n_records, n_records)])

    folder = write_files(tmp_path, {"a.csv": content})
    blocks_df = objects.get_line_blocks(
        objects.list_objects(spark, folder), folder, block_bytes=4_000
    )
    assert_same_rows(
        text_files.explode_block_lines(blocks_df).groupBy("line").count(),
        [("1234567", n_records)],
    )


def parse_elements_in_blocks(content: bytes, block_bytes: int) -> list | None:
    stream, raw_elements, in_string, depth = pa.BufferReader(content), [], False, 0
    for start in range(0, len(content) + 1, block_bytes):
        raw_elements += json_arrays._iter_block_elements(
            stream, start, block_bytes, in_string, depth
        )
        string_mask, depth_deltas, _ = json_arrays._scan_block_structure(
            stream, start, block_bytes, in_string
        )
        in_string = string_mask[-1:].any()
        depth = depth + int(depth_deltas[~string_mask].sum())
    try:
        return [json.loads(element.decode()) for element in raw_elements]
    except ValueError:
        return None


@given(
    st.lists(ELEMENTS, max_size=4),
    st.integers(1, 40),
    st.sampled_from([None, 1]),
    st.data(),
)
@settings(deadline=None, database=None, max_examples=300)
def test_block_parsing_matches_json_loads_on_valid_and_corrupted_arrays(
    elements, block_bytes, indent, data
):
    text = json.dumps(elements, indent=indent, ensure_ascii=False)
    assert parse_elements_in_blocks(text.encode(), block_bytes) == elements
    pos = data.draw(st.integers(0, len(text)))
    corrupted = (
        text[:pos]
        + data.draw(EDGE_CASE_TEXT)
        + text[pos + data.draw(st.sampled_from([0, 1, len(text)])) :]
    )
    try:
        expected = value if isinstance(value := json.loads(corrupted), list) else None
    except ValueError:
        expected = None
    assert parse_elements_in_blocks(corrupted.encode(), block_bytes) == expected


@pytest.mark.parametrize("n_documents", [0, 200])
def test_array_round_trips_through_parallel_write_and_read(
    spark, tmp_path, n_documents
):
    documents_df = spark.range(n_documents).selectExpr(
        r"""to_json(struct(id, repeat('"],\\', int(id))))"""
    )
    json_arrays.write_array(documents_df, str(tmp_path), "all.json")
    assert len(json.loads((tmp_path / "all.json").read_text())) == n_documents
    assert_same_rows(
        json_arrays.read_elements(spark, str(tmp_path), "all.json", block_bytes=257),
        documents_df,
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_write_array_uses_single_task_only_on_unmounted_storage(
    spark, tmp_path, monkeypatch, is_mounted
):
    monkeypatch.setattr(
        json_arrays.FolderClient, "is_mounted", is_mounted, raising=False
    )
    df = (
        spark.range(0, 200, numPartitions=8)
        .where("id >= 50")
        .selectExpr("to_json(struct(id, 'é' AS mark))")
    )
    (tmp_path / "all.json").write_text("older and longer " * 1_000)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        json_arrays.write_array(df, str(tmp_path), "all.json")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(str(tmp_path))
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        min(tracker.getStageInfo(stage).numTasks for stage in stages) > 1
    ) == is_mounted
    assert json.loads((tmp_path / "all.json").read_bytes()) == [
        {"id": i, "mark": "é"} for i in range(50, 200)
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["all.json"]
