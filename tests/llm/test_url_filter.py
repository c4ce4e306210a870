"""Tests for point-in-time URL filtering against a change log replay for each capture. All URLs are synthetic."""

from __future__ import annotations

import random
from datetime import datetime

from tarnhouse.llm.url_filter import ACTIONS, build_validity_intervals, with_listings
from tests.support.compare import assert_same_rows

ENTRY_SCHEMA = "pattern string, action string, category string, dated_at timestamp_ntz"
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"


def timestamp_on_day(day: int) -> datetime:
    return datetime(2024, 3, day, 2, 30)


def build_intervals(spark, entries: list[tuple]):
    return build_validity_intervals(
        spark.createDataFrame(entries, ENTRY_SCHEMA).coalesce(2)
    )


def test_validity_intervals_have_no_overlaps_or_duplicates(spark):
    log = [(1, "remove"), (2, "block"), (2, "block"), (3, " BLOCK"), (5, "remove")]
    log += [(7, "allow"), (9, "allow"), (9, "block")]
    entries = [
        ("*.Bad.example/", action, "spam", timestamp_on_day(day)) for day, action in log
    ]
    entries += [
        (None, "block", None, timestamp_on_day(1)),
        ("/a", "block", None, timestamp_on_day(1)),
        ("b.example", None, None, timestamp_on_day(1)),
    ]
    entries += [
        ("b.example", "block", None, None),
        ("b.example", "ponder", None, timestamp_on_day(1)),
    ]
    expected = [
        ("block", timestamp_on_day(2), timestamp_on_day(5)),
        ("allow", timestamp_on_day(7), timestamp_on_day(9)),
        ("block", timestamp_on_day(9), None),
    ]
    assert_same_rows(
        build_intervals(spark, entries),
        [("bad.example", action, "spam", *interval) for action, *interval in expected],
    )


def test_captures_match_the_most_specific_entry_valid_at_fetch_time(spark):
    rng = random.Random(0)
    hosts = ["example", "a.example", "x.a.example", "xa.example", *["hot.example"] * 3]
    paths = ["", "/p", "/p/q", "/pq"]

    def generate_event() -> tuple[str, str, datetime]:
        return (
            rng.choice(hosts),
            rng.choice(paths),
            timestamp_on_day(rng.randint(1, 28)),
        )

    log = [(*generate_event(), rng.choice(["remove", *ACTIONS])) for _ in range(150)]
    captures = [generate_event() for _ in range(600)]

    def replay_log(host: str, path: str, fetched_at: datetime) -> tuple:
        sorted_log = sorted(log, key=lambda entry: (entry[2], ACTIONS.index(entry[3])))
        latest_actions = {
            entry[:2]: entry[3] for entry in sorted_log if entry[2] <= fetched_at
        }
        matches = [
            (
                len(listed_host),
                len(listed_path),
                listed_host + listed_path,
                action == "block",
            )
            for (listed_host, listed_path), action in latest_actions.items()
            if action != "remove"
            if f".{host}".endswith(f".{listed_host}")
            and f"{path}/".startswith(f"{listed_path}/")
        ]
        return (
            f"https://{host}{path}?q=/p",
            fetched_at,
            *max(matches, default=(0, 0, None, False))[2:],
        )

    expected = [replay_log(*capture) for capture in captures]
    intervals = build_intervals(
        spark,
        [(host + path, action, None, dated_at) for host, path, dated_at, action in log],
    )
    actual = with_listings(
        spark.createDataFrame([row[:2] for row in expected], CAPTURE_SCHEMA).coalesce(
            2
        ),
        intervals,
    )
    assert_same_rows(
        actual.select("url", "fetched_at", "listing.pattern", "is_blocked"), expected
    )


def test_handles_edge_case_captures(spark):
    blocked = ["HTTP://me:pw@WWW.Bad.Example.:8080/x#y", "bad.example", "//[::1]:80/"]
    blocked += [f"http://{'a.' * 9_999}bad.example/" * 9]
    allowed = [
        None,
        "",
        "not a url",
        "http://bad.example@good.example/",
        "http://good.example/bad.example",
    ]
    expected = [
        (url, timestamp_on_day(5), url in blocked) for url in 2 * (blocked + allowed)
    ] + [(blocked[0], None, False)]
    captures = spark.createDataFrame(
        [row[:2] for row in expected], CAPTURE_SCHEMA
    ).coalesce(2)
    captures = captures.selectExpr(
        "*", "1 AS pattern", "2 AS asked_url", "3 AS listing", "4 AS is_blocked"
    )
    intervals = build_intervals(
        spark,
        [
            (host, "block", None, timestamp_on_day(1))
            for host in ("bad.example", "[::1]")
        ],
    )
    actual = with_listings(captures, intervals)
    assert_same_rows(
        actual.drop("listing"),
        [
            (url, fetched_at, 1, 2, is_blocked)
            for url, fetched_at, is_blocked in expected
        ],
    )


def test_empty_list_blocks_nothing_and_empty_input_returns_no_rows(spark):
    captures = spark.createDataFrame(
        [("a.example", timestamp_on_day(1))], CAPTURE_SCHEMA
    )
    empty_intervals = build_intervals(spark, [])
    assert_same_rows(
        with_listings(captures, empty_intervals),
        [("a.example", timestamp_on_day(1), None, False)],
    )
    assert with_listings(captures.where("url = ''"), empty_intervals).collect() == []
