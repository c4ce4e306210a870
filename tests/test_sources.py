"""Test the external source readers against test doubles. All URLs, pages and documents are synthetic."""

from __future__ import annotations

import io
import json
import sys
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace
from unittest.mock import MagicMock

import duckdb
import pytest
import requests
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnhouse.sources import web
from tarnhouse.sources.collection import MongoCollection, read_collection
from tarnhouse.sources.relational import JdbcDatabase, RangePartitioning, read_query
from tests.support.compare import assert_same_rows
from tests.support.standins import (
    DERBY_OPTIONS,
    FakeCollection,
    ScriptedWeb,
    create_jdbc_table,
)

PROJECTS = [
    (
        n,
        None if n % 10 == 0 else 7 if n % 3 else n - 30,
        f"00{n}",
        Decimal(n) / 4,
        date(2024, 1, 1),
        datetime(2024, 1, 2),
    )
    for n in range(90)
]


@pytest.fixture(scope="module")
def projects(spark):
    return spark.createDataFrame(
        PROJECTS,
        "id bigint, firm bigint, code string, spend decimal(18,2), started date, updated timestamp_ntz",
    )


@pytest.fixture(scope="module")
def database(spark, projects):
    return JdbcDatabase(
        spark, create_jdbc_table(projects, "projects", "CODE varchar(9)"), DERBY_OPTIONS
    )


@pytest.mark.parametrize(
    "slicing",
    [None, RangePartitioning("firm", 5), RangePartitioning("firm", 4, bounds=(0, 10))],
)
def test_partitioned_read_returns_each_row_once_and_preserves_types(
    database, projects, slicing
):
    df = read_query(database, "SELECT * FROM projects -- all of them", slicing)
    assert df.rdd.getNumPartitions() == (slicing.n_ranges if slicing else 1)
    assert_same_rows(df, projects)


def test_hot_key_is_spread_across_partitions(database):
    df = read_query(
        database,
        "SELECT * FROM projects",
        RangePartitioning("firm", 2, split_by="id", n_splits=5),
    )
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == len(PROJECTS)
        and max(partition_sizes) <= len(PROJECTS) / 5
    )


def test_query_and_connection_errors_propagate(spark, database):
    with pytest.raises(Exception, match="MISSING.* does not exist"):
        read_query(database, "SELECT * FROM missing")
    with pytest.raises(Exception, match="nowhere.* not found"):
        read_query(
            JdbcDatabase(spark, "jdbc:derby:memory:nowhere", DERBY_OPTIONS), "VALUES 1"
        )


@settings(max_examples=40, deadline=None, database=None)
@given(st.integers(-9, 9), st.integers(-9, 9), st.integers(1, 12), st.integers(1, 3))
def test_each_value_matches_exactly_one_partition_predicate(
    lower, upper, n_ranges, n_splits
):
    predicates = RangePartitioning(
        "v", n_ranges, split_by="v", n_splits=n_splits
    ).conditions(lower, upper)
    n_matches = " + ".join(
        f"coalesce({predicate}, false)::INTEGER" for predicate in predicates
    )
    assert duckdb.sql(
        f"SELECT DISTINCT {n_matches} FROM unnest(range(-12, 13) || [NULL]) t(v)"
    ).fetchall() == [(1,)]


@pytest.mark.parametrize("ids", [[], [5], [*range(300), *range(10**6, 10**9, 10**7)]])
def test_read_collection_returns_all_documents_in_balanced_partitions(spark, ids):
    df = read_collection(spark, FakeCollection(ids), n_ranges=8)
    assert_same_rows(df, [(str(doc_id),) for doc_id in ids])
    assert all(
        row["count"] <= len(ids) / 6 + 1
        for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_mongodb_range_scan_uses_index_bounds(monkeypatch):
    pymongo = MagicMock()
    monkeypatch.setitem(sys.modules, "pymongo", pymongo)
    monkeypatch.setitem(sys.modules, "bson", SimpleNamespace(json_util=json))
    mock_find = pymongo.MongoClient.return_value.__enter__.return_value["design"][
        "colors"
    ].find
    mock_find.return_value = [{"_id": 0}]
    assert list(
        MongoCollection("mongodb://db.example", "design", "colors").scan(0, None)
    ) == ['{"_id": 0}']
    mock_find.assert_called_once_with(hint=[("_id", 1)], min=[("_id", 0)])


def test_only_missing_responses_and_transient_errors_are_retried(spark):
    expected = {
        "200": (200, 1, False),
        "404,200": (404, 1, False),
        "503,0,200": (200, 3, False),
        "429,500,502,200": (502, 3, False),
        "0": (None, 3, True),
        "malformed": (None, 1, True),
    }
    urls_df = spark.createDataFrame(
        [(script, f"test://{script}/text") for script in expected],
        ["object_key", "url"],
    )
    responses_df = web.fetch_urls(
        urls_df, ScriptedWeb, web.RetryPolicy(first_wait_seconds=0)
    )
    outcomes_df = responses_df.selectExpr(
        "object_key", "http_status", "n_attempts", "error IS NOT NULL"
    )
    assert_same_rows(
        outcomes_df, [(script, *outcome) for script, outcome in expected.items()]
    )
    assert responses_df.select("response_id").distinct().count() == len(expected)
    assert_same_rows(responses_df, responses_df)


@pytest.mark.parametrize(
    "content_type, content",
    [
        ("text/html; charset=ISO-8859-1", b"caf\xe9"),
        ("text/html", "\ufeffcafé".encode()),
        ("text/html; charset=unknown", "café".encode()),
        ("", b"caf\xe9"),
    ],
)
def test_http_client_forwards_timeout_and_headers_and_decodes_body(
    content_type, content
):
    sent = {}

    class StubAdapter(requests.adapters.BaseAdapter):
        def send(self, request, timeout, **_):
            sent.update(timeout=timeout, language=request.headers["Accept-Language"])
            response = requests.Response()
            response.status_code, response.raw = 429, io.BytesIO(content)
            response.headers.update({"Content-Type": content_type, "Retry-After": "7"})
            return response

    class OfflineClient(web.HttpClient):
        def new_session(self):
            session = super().new_session()
            session.mount("https://", StubAdapter())
            return session

    result = OfflineClient().get(
        {"url": "https://shop.example/", "headers": [("Accept-Language", "pt")]}, 2.5
    )
    assert (result, sent) == (
        web.HttpResponse(429, "café", 7.0),
        {"timeout": 2.5, "language": "pt"},
    )


def test_response_ids_increase_across_fetches(spark):
    urls_df = spark.range(20).selectExpr(
        "'test://200/' || id AS url", "string(id) AS object_key"
    )
    first, second = (
        {row.response_id for row in web.fetch_urls(urls_df, ScriptedWeb).collect()}
        for _ in range(2)
    )
    assert len(first | second) == 40 and max(first) < min(second)
