"""Small source tables of edge-case rows.

All data is synthetic, including the deliberately malformed JSON, HTML and CSV.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import cycle
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
DOUBLE = pa.float64()
TIME = pa.timestamp("us")

# Falls in the hour skipped by daylight saving time in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)

RESEARCH_SCHEMA = {
    "research_id": LONG,
    "firm_id": LONG,
    "industry_id": LONG,
    "project_code": TEXT,
    "title": TEXT,
    "discipline": TEXT,
    "stage": TEXT,
    "started_on": pa.date32(),
    "ended_on": pa.date32(),
    "staff": INT,
    "spend": pa.decimal128(18, 2),
    "public_share": DOUBLE,
    "is_audited": pa.bool_(),
    "notes": TEXT,
    "updated_at": TIME,
}
RESPONSE_SCHEMA = {
    "response_id": LONG,
    "url": TEXT,
    "object_key": TEXT,
    "fetched_at": TIME,
    "http_status": INT,
    "body": TEXT,
}


def timestamp_at_minute(offset: float) -> datetime:
    return DST_GAP_TIMESTAMP + timedelta(minutes=offset)


def table(schema: dict, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], pa.schema(schema)
    )


def local_files() -> pa.Table:
    header = "Year,Firm_id,Industry_code,Area,Variable,Units,Value"
    values = [
        *(
            "12",
            " 7.5 ",
            "1.20e+03",
            "+5",
            "-0",
            ".5",
            "5.",
            "0.005",
            "-0.005",
            "-0.001",
            "007",
            "1e-400",
        ),
        *(
            "16777216",
            "16777217",
            "33554434",
            str(2**63),
            str(2**63 + 1),
            str(2**127),
            str(2**127 + 1),
            "9" * 45,
        ),
        *(
            '"1,234"',
            '"-1,234,567.891"',
            '"12,34"',
            '" 1,234 "',
            "C",
            " S ",
            "c",
            "",
            '""',
            "  ",
        ),
        *(
            "n/a",
            "1d",
            "1f",
            "NaN",
            "Infinity",
            "0x1p3",
            "1_000",
            "１２",
            "\t1",
            "1 2",
            "--1",
            "9999999999999999.995",
        ),
    ]
    value_lines = [
        f"2021,{firm_id},0090,Norvale,Value {firm_id},units,{value}"
        for firm_id, value in enumerate(values)
    ]
    edge_case_lines = [
        '2020,1,0001,"Dunmarrow, East",Research outlay,thousands,10',
        '2020,1,0001,"Dunmarrow, East",Research outlay,thousands,10',
        "",
        '2021,1,0001, São Telvo ,"Other ""one-off"" costs",back\\slash,3,surplus,more',
        "2021,2,0001,,Research outlay,,25",
        "2021,2,0001,,Research outlay,,C",
        "2023,2,0001,,Research outlay,,-4",
        "2024,2,0001,,Research outlay,,4",
        " 2021 , 3 ,0001,, Turnover ,,1",
        "2021,3",
        "   ",
        ",,,,,,",
        "#2021,3,0001,,Turnover,,1",
        header,
        "2147483648,9223372036854775808,0001,,Turnover,,1",
        "-2147483648,+4,0001,,Turnover,,1",
        "2021.0,n/a,0001,,turnover,,1",
    ]
    mixed_type_lines = [
        'small,"big, ""wide""",real,flag,day,moment,mixed,none,,no day,no time,padded',
        '007,2147483648,1e3,TRUE,2024-02-29,2024-03-10 02:30:00,1,,x,2023-02-29,2024-01-01 24:00:00," 1"',
        '"-5",1,9223372036854775808,false,"2024-01-01",2024-01-01 00:00:00,true,"",y,'
        "2023-02-28,2024-01-01 23:59:60,1,surplus",
        "+1",
    ]
    files = [
        ("drop/annual-enterprise-values.csv", 0, "\n".join([header, *value_lines])),
        (
            "drop/annual-enterprise-shapes [1]: 100%.csv",
            1,
            "\ufeff" + "\r\n".join([header, *edge_case_lines, ""]),
        ),
        (
            "drop/a/annual-enterprise-resent.csv",
            5,
            f"{header}\n2021,2,0002,,Research outlay,,99\n",
        ),
        (
            "drop/b/annual-enterprise-resent.csv",
            5,
            f"\n\n{header}\n2021,2,0002,,Research outlay,,\r",
        ),
        (
            "drop/c/annual-enterprise-resent.csv",
            4,
            f"{header}\n2021,2,0002,,Research outlay,,97\n",
        ),
        ("a/annual-enterprise-emptied.csv", 9, header),
        (
            "z/annual-enterprise-emptied.csv",
            8,
            f"{header}\n1999,1,0003,,Research outlay,,1\n",
        ),
        ("annual-enterprise-.csv", 0, ""),
        (
            "drop/annual-enterprise-large.csv",
            0,
            header
            + "".join(
                f"\n2019,{n},0004,Quillmoor,Headcount,persons,{n}" for n in range(7000)
            ),
        ),
        ("drop/Annual-enterprise-case.csv", 0, f"{header}\n1998,1,1,,Turnover,,1"),
        ("drop/annual-enterprise-dir.csv/other.txt", 0, "a\r\r\nb\n\n"),
        ("drop/mixed.csv", 0, "\n".join(mixed_type_lines)),
        ("drop/blank.csv", 0, "\ufeff\r\n\n"),
        ("drop/revisão/ルメノ 𝒳.TXT", 0, "\ufeff\ufeff𝒳"),
        *(
            (f"drop/{name}", 0, name)
            for name in (
                "_READY",
                ".lock",
                ".hidden.txt",
                "a.tar.GZ",
                "a.gz",
                "dot.",
                "%41",
                "...",
            )
        ),
        *(
            (path, 0, "refused")
            for path in (
                "drop/ends/",
                "drop/.",
                "drop/..",
                "../up.txt",
                "/root.txt",
                "a//b.txt",
                "",
            )
        ),
    ]
    rows = [
        (path, timestamp_at_minute(minute), text.encode())
        for path, minute, text in files
    ]
    rows += [
        ("drop/latin.csv", timestamp_at_minute(0), b"caf\xe9\n1\n"),
        ("drop/surrogate.txt", timestamp_at_minute(0), b"\xed\xa0\x80"),
    ]
    return table(
        {"file_path": TEXT, "modified_at": TIME, "file_bytes": pa.binary()}, rows
    )


def make_project_row(research_id: int, choose) -> list:
    dates = [
        None,
        date(2020, 2, 29),
        date(2021, 1, 3),
        date(2021, 8, 31),
        date(2022, 12, 31),
        date(2024, 12, 30),
    ]
    dates += [date(2023, 1, 1) + timedelta(offset) for offset in (0, 0, 0, 88, 89, 90)]
    spends = [
        "0.00",
        "-0.01",
        "0.05",
        "-0.05",
        "100.00",
        "100.00",
        "100.00",
        "50000.00",
        "500000.00",
        "99999999999.99",
    ]
    notes = [
        "\\N",
        "a\r\nb\nc\rd",
        '"quoted", \\"',
        "x\nGR-01234",
        "GR-123456 GR-00007x",
        "gr-11111",
        "𝒳" * 30,
        "\x00",
        "\r",
    ]
    return [
        research_id,
        choose([None, 1, 1, 1, 1, 2, 3, 4, 5, 30, 999]),
        choose([None, 1, 1, 2, 5, 11, 20, 21, 23, 30, 999]),
        choose([None, "", "007", "7", "1e3", "x", "9" * 20]),
        choose(
            [None, "", " ", "\tÉcu  ЗОРВЕЛ\r\n two ", "007", "no\u00a0break", "#hash"]
        ),
        choose([None, "", "optics", " Optics ", "QUÍMICA", "química"]),
        choose([None, "", "active", "active", "Active", "paused", "cancelled"]),
        choose(dates),
        choose(dates),
        choose([None, 0, -3, 2, 2, 10, 2147483647]),
        choose([None, None, *map(Decimal, spends)]),
        choose([None, 0.0, -0.0, 0.1, 1.0, 1.5, float("nan"), float("inf"), 1e-300]),
        choose([None, True, False, False]),
        choose([None, "", " padded ", *notes]),
        choose(
            [
                None,
                timestamp_at_minute(0),
                timestamp_at_minute(1),
                datetime(1969, 12, 31, 23, 59, 58, 999999),
                datetime(2024, 1, 1, 0, 0, 0, 1),
            ]
        ),
    ]


def research() -> pa.Table:
    choose = random.Random(1).choice
    return table(
        RESEARCH_SCHEMA,
        [
            make_project_row(research_id, choose)
            for research_id in [*range(-3, 700, 2), 2**53, 2**53 + 1]
        ],
    )


def research_changes() -> pa.Table:
    rng, rows = random.Random(2), []
    for change_id in range(150):
        row = make_project_row(rng.randrange(40), rng.choice)
        is_deleted = rng.random() < 0.3
        values = [None] * 13 if is_deleted else row[1:-1]
        rows += [
            [change_id, is_deleted, row[0], *values, row[-1] or timestamp_at_minute(0)]
        ] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return table({"change_id": LONG, "is_deleted": pa.bool_(), **RESEARCH_SCHEMA}, rows)


def parents() -> dict[int, int | None]:
    """Return a child-to-parent map with a long chain, a star, a missing parent, a self-loop and a cycle with branches."""
    chain = {node: node - 1 for node in range(2, 12)}
    return {
        1: None,
        **chain,
        12: 1,
        13: 1,
        14: 999,
        15: 14,
        20: 21,
        21: 22,
        22: 20,
        23: 22,
        24: 23,
        25: 21,
        30: 30,
        31: 30,
    }


def firms() -> pa.Table:
    profiles = [
        *(
            None,
            "",
            "null",
            "[]",
            "{}",
            '{"listed": true} x',
            '{"listed": true}{}',
            "{'listed': true}",
            '{"listed": tru',
        ),
        ' {"listed": false, "contact": {"site": "\\u00e9\\n\\"x\\""}, "markets": ["a", 1]} ',
        '{"listed": "true", "contact": {"site": 5}, "markets": [1, "a"]}',
        '{"Listed": true, "contact": "x", "markets": "[\\"a\\"]"}',
        '{"listed": 1, "listed": true, "markets": [], "contact": [{"site": "x"}]}',
        '{"listed": null, "markets": [null]}',
    ]
    records = zip(
        parents().items(),
        cycle([None, 1, 2]),
        cycle(["Pellin's Reach", None, "pellin's reach"]),
        cycle(profiles),
    )
    rows = [
        (
            firm_id,
            area and f"Firm {firm_id % 4}",
            industry_id,
            area,
            owner_id,
            firm_id,
            profile_json,
        )
        for (firm_id, owner_id), industry_id, area, profile_json in records
    ]
    column_names = (
        "firm_id",
        "firm_name",
        "industry_id",
        "area",
        "owner_id",
        "employees",
        "profile_json",
    )
    return table(
        dict(zip(column_names, (LONG, TEXT, LONG, TEXT, LONG, INT, TEXT))), rows
    )


def industries() -> pa.Table:
    rows = [
        (node, parent, f"{node:04}", f"Trade {node % 3}" if node % 5 else None)
        for node, parent in parents().items()
    ]
    return table(
        {
            "industry_id": LONG,
            "parent_id": LONG,
            "industry_code": TEXT,
            "industry_name": TEXT,
        },
        rows,
    )


def colors() -> pa.Table:
    records = zip(
        range(40),
        cycle([None, "", " red ", 'a "quoted"\n\\ 𝒳\u2028']),
        cycle(
            [
                "#f00",
                "#F00",
                "#ff0000",
                "#fe0101",
                "#000",
                "#abc\n",
                "f00",
                "#ff00",
                "#ggg",
                None,
                "#0000ff",
            ]
        ),
        cycle(
            [
                None,
                [],
                [None, ""],
                ["b", " A ", "a", None, "b"],
                [" ", "a", "c"],
                ["solo"],
                ["é", "z", "a"],
            ]
        ),
        cycle(
            [
                None,
                {"finish": None, "opacity": None},
                {"finish": "Matte", "opacity": float("nan")},
                {"finish": "", "opacity": 1e-7},
            ]
        ),
        cycle([None, 0, 2**63 - 1]),
        cycle(
            [
                None,
                timestamp_at_minute(0),
                datetime(2023, 4, 5, 6, 7, 8, 999999),
                datetime(1960, 1, 1, 0, 0, 0, 1000),
                timestamp_at_minute(60),
            ]
        ),
    )
    schema = {"oid": TEXT, "color": TEXT, "hex_value": TEXT, "tag_list": pa.list_(TEXT)}
    schema |= {
        "swatch": pa.struct({"finish": TEXT, "opacity": DOUBLE}),
        "uses": LONG,
        "added_at": TIME,
    }
    return table(schema, [(f"{i:024x}", *fields) for i, *fields in records])


def color_dumps() -> pa.Table:
    def make_oid(number: int) -> dict:
        return {"$oid": f"{number:024x}"}

    uses = [
        7,
        -(2**63),
        2**63,
        7.0,
        "7",
        True,
        {"$numberLong": "-12"},
        {"$numberLong": 12},
        {"$numberLong": "1.5"},
    ]
    dates = [
        "2024-03-10T02:30:00Z",
        "2023-01-01T00:00:00.5Z",
        "2023-02-30T00:00:00Z",
        "2023-01-01T00:00:00+01:00",
        "2023-01-01",
    ]
    dates += [
        -1,
        1.5,
        253402300799999,
        253402300800000,
        2**62,
        {"$numberLong": "1710037800000"},
        {"$numberLong": "x"},
        None,
    ]
    extended_json_docs = [{"_id": make_oid(2), "uses": value} for value in uses] + [
        {"added": {"$date": value}} for value in dates
    ]
    edge_case_docs = [
        {"_id": make_oid(0), "color": None, "value": "#f00"},
        *(None, 5, "text", [{"_id": "nested"}], {}),
        {
            "_id": "plain",
            "color": 5,
            "Color": "other",
            "value": ["#f00"],
            "tags": [1, "a"],
            "swatch": "flat",
        },
        {
            "_id": {"$oid": "FFFFFFFF" + "0" * 16},
            "color": 'é "q"\n',
            "a.b": 1,
            "a": {"b": 1.5},
            "": {"": None},
        },
        {
            "_id": {"$oid": "short"},
            "mix": [[1, 2e0], [], [{"base": [[[[{"deep": True}]]]]}], None],
            "added": "2023-01-01",
        },
        {"_id": {"$oid": 5}, "mix": "flat", "nothing": None},
        {"_id": "", "color": "empty id"},
        {"_id": 12},
    ]
    dump_files = [
        ("shapes.json", 0, json.dumps(edge_case_docs)),
        ("wrapped.json", 0, json.dumps(extended_json_docs, indent=2)),
        (
            "a/tied.json",
            3,
            json.dumps(
                [
                    {"_id": make_oid(1), "color": "first"},
                    {"_id": make_oid(1), "color": "second"},
                ]
            ),
        ),
        (
            "b/tied.json",
            3,
            json.dumps(
                [
                    {"_id": make_oid(1), "color": "third", "value": "#123"},
                    {"_id": f"{1:024x}"},
                ]
            ),
        ),
        ("z_late.json", -9, json.dumps([{"_id": make_oid(1), "color": "old"}])),
        ("_twice.json", 0, '[{"_id": "twice", "color": "a", "color": "b"}]'),
        *(
            (f"broken{i}.json", 9, text)
            for i, text in enumerate(
                ['[{"_id": "x"}, {"_id"', "[]", "", '{"_id": "x"}']
            )
        ),
        *(
            (f"trailing{i}.json", 9, '[{"_id": "x"}]' + suffix)
            for i, suffix in enumerate(["]", ",1", " x", ",1]"])
        ),
    ]
    return table(
        {"object_key": TEXT, "dumped_at": TIME, "dump_json": TEXT},
        [(key, timestamp_at_minute(minute), text) for key, minute, text in dump_files],
    )


def api_responses() -> pa.Table:
    def make_rate_entry(code: str, rate) -> dict:
        return {
            "code": code,
            "symbol": "&#164;",
            "rate": "1,000.5",
            "description": "Écu",
            "rate_float": rate,
        }

    def make_snapshot(
        timestamp="2024-03-10T02:30:00+00:00", chart="Velmark", **rates
    ) -> str:
        bpi = {code: make_rate_entry(code, rate) for code, rate in rates.items()}
        return json.dumps(
            {
                "time": {"updated": "then", "updatedISO": timestamp},
                "disclaimer": "",
                "chartName": chart,
                "bpi": bpi,
            }
        )

    edge_case_entries = {
        "QAX.old": make_rate_entry("QAX", 9),
        "A B": {},
        "nil": None,
        "list": [1],
        "": {"rate_float": 1e3, "x": [], "y": {}, "z": False},
    }
    timestamps = [
        "2024-03-09T23:30:00-03:00",
        "2024-03-11T00:10:00+05:30",
        "2024-03-10T02:30:59.9Z",
        "2024-03-12T08:00+0100",
    ]
    timestamps += [
        "2024-03-10T02:30:00",
        "2024-02-30T00:00:00+00:00",
        "2024-03-10",
        "pending",
        5,
        None,
    ]
    bodies = [
        make_snapshot(QAX=2, ZEB=4.0),
        make_snapshot(QAX=2.0, ZEB=5),
        make_snapshot(QAX=0, ZEB=6),
        make_snapshot(chart="velmark", QAX=3, ZEB=-1, VOL="7"),
        make_snapshot(chart=7, QAX=1e-7, VOL=12345678901234567890123),
        *(
            make_snapshot(timestamp, QAX=10 + i)
            for i, timestamp in enumerate(timestamps)
        ),
        json.dumps(
            {
                "chartName": "Odd",
                "time": {"updatedISO": timestamps[0]},
                "bpi": edge_case_entries,
            },
            indent=1,
        ),
        '{"bpi": {"QAX": {"code": "first"}, '
        '"QAX": {"code": "a", "code": "QAX", "rate_float": 0.1234567890123456789012}}}',
        *(
            '{"bpi": {}}',
            '{"bpi": []}',
            '{"bpi": null}',
            '{"BPI": {"a": {}}}',
            '{"bpi": "{}"}',
            '[{"bpi": {}}]',
        ),
        *(
            "null",
            " 5 ",
            '"a, [b]: {c} \\" \\\\"',
            "true",
            None,
            "",
            " ",
            "<html>",
            "NaN",
            '{"a": 01}',
            "{'a': 1}",
            '{"a": 1,}',
        ),
        *(
            make_snapshot(QAX=1) + suffix
            for suffix in ("x", "}", "]", ",1", "{}", "\n")
        ),
        make_snapshot(QAX=1)[:-1],
    ]
    keys = [
        "../up.json",
        "/root.json",
        "",
        ".",
        "a/b",
        "a",
        "a/b/c",
        "_hidden",
        "x" * 400,
        "KEY",
        "key",
        "é?*:\x00\n",
    ]
    keys += [f"poll{i // 2}.json" for i in range(len(bodies))]
    rows = [
        (
            i,
            f"https://api.example/{i % 3}",
            keys[i],
            timestamp_at_minute(i // 2),
            200,
            body,
        )
        for i, body in enumerate(bodies)
    ]
    statuses = [None, 503, 206, 200, 204, None, 500, 404]
    rows += [
        (
            200 - i,
            "https://api.example/0",
            "retry",
            timestamp_at_minute(50 + i // 2),
            status,
            bodies[0],
        )
        for i, status in enumerate(statuses)
    ]
    return table(
        RESPONSE_SCHEMA,
        [
            *rows,
            (300, "https://down.example/", "never", timestamp_at_minute(0), None, None),
            *rows[::4],
        ],
    )


def page_responses() -> pa.Table:
    def render_offer(offer_id, price="1,00", currency="ZEB", title="Oak table") -> str:
        category = title.split()[-1]
        attributes = f'class="offer" data-id="{offer_id}" data-currency="{currency}" data-category="{category}"'
        return f'<li {attributes}><a href="/o">{title}</a><span class="price">{price}</span></li>'

    prices = [
        "1.047",
        "1.234.567,89",
        "1234,50",
        " 5\n",
        "1,5",
        "12.34",
        "1.2345",
        ",50",
        "-1",
        "",
        "9" * 17,
        "1&#44;50",
        "<b>2</b>,00",
    ]
    offer_fragments = [
        *(render_offer(100 + i, price) for i, price in enumerate(prices)),
        "<LI DATA-ID=7 Data-Currency='Q&amp;X' CLASS='new offer'>"
        "<A HREF=/x>A &lt;b&gt; <b>B</b>\n &amp;amp; &#x1F600;</A >"
        "<a>second</a><SPAN class=seller>"
        " &eacute;&#150;&#0;&#xD800;&#99999999999;&unknown; &apos;&nbsp;& x </SPAN></LI>",
        """<li title='a > b data-id="1"' x-data-id="2" data-id = "8" class="offer"><a href="/o">1 < 2</a></li>""",
        '<li class="offer" data-id="9"><ul><li>oak</li><li><ol><li>deep</li></ol></li></ul>'
        '<span class="old-price">9,00</span><span class="price"><span>3</span>,<span>00</span></span></li>',
        '<li class="offer" data-id="10"><a href="/o">never closed</a>'
        + render_offer(11, title="Steel saw"),
        '<li class="offers" data-id="12"></li><li class="no-offer" data-id="13"></li>'
        '<li class="Offer" data-id="14"></li>',
        '<link class="offer" data-id="15"><li class="offer"></li><li class="offer" data-id="-16"><a></a></li>',
        *(render_offer(offer_id) for offer_id in ("x", "1.5", "", 2**63)),
        f"<!-- {render_offer(17)} <script> -->{render_offer(18)}<SCRIPT src='x'>'<!-- {render_offer(19)}'</SCRIPT >{render_offer(20)}",
        '<li class="offer" data-id="21"><a href="/o">cut off',
    ]
    links_html = (
        """<TITLE lang="pt"> A &amp;\n B </TITLE><title>second</title>"""
        """<a name="top"><abbr href="/no"><a data-href="/no">"""
        """<a href="/p/1#top"><A class='n' HREF='/p/1'><a href=/p/1><a href="">"""
        """<a title="href='/no'" href="/q?a=1&amp;b=2">"""
        """<a href="//shop.example/lost"><a href="https://SHOP.example:8443/"><a href="http://other.example/">"""
        """<a href="mailto:x@other.example"><a href="/"><!-- <a href="/lost"> --><script><a href="/lost">"""
    )
    base_url = "https://shop.example/"
    pages = [
        (base_url, "home", 0, 200, links_html),
        (
            base_url + "#again",
            "home",
            -1,
            200,
            '<a href="https://Other.example:8443/far">',
        ),
        (
            base_url + "q?a=1&b=2",
            "../q",
            1,
            200,
            "<title> </title>" + "".join(offer_fragments),
        ),
        (base_url + "lost", "", 1, 200, '<title>cut off<a href="/p/3"'),
        (
            "https://Other.example:8443/far",
            "a/b",
            1,
            200,
            '<a href="/far"><a href="/next">',
        ),
        ("https://Other.example:8443/next", "a", 1, 200, ""),
        (
            "https://user@[::1]:80/x y",
            "ünï",
            1,
            200,
            "<!-- never closed <title>x</title>",
        ),
        ("no address", "x" * 300, 1, 200, '<a href="https://shop.example/">'),
        *(
            (
                f"{base_url}p/{step}",
                f"step{step}",
                2,
                200,
                f'<a href="/p/{step + 1}"><a href="/p/{step - 1}">',
            )
            for step in range(1, 10)
        ),
        *(
            (base_url, "home", 5, status, body)
            for status, body in [
                (200, None),
                (206, render_offer(1)),
                (None, None),
                (500, "error"),
            ]
        ),
    ]
    price_history = [
        (-5, "1,00", "ZEB"),
        (0, "1,00", "ZEB"),
        (0, "2,00", "ZEB"),
        (1, "2", "ZEB"),
        (2, "2,00", "QAX"),
        (3, "ask", "QAX"),
    ]
    price_history += [
        (4, "2,00", "QAX"),
        (5, "1,00", "ZEB"),
        (6, "1,00", "VOL"),
        (900, "1,00", "none"),
    ]
    pages += [
        (
            base_url + "deal",
            "deal",
            minute,
            200,
            render_offer(1, price, currency) + render_offer(1, "9,99"),
        )
        for minute, price, currency in price_history
    ]
    rows = [
        (i, url, key, timestamp_at_minute(minute), status, body)
        for i, (url, key, minute, status, body) in enumerate(pages)
    ]
    return table(RESPONSE_SCHEMA, rows + rows[::2])


def lake_objects() -> pa.Table:
    keys = [
        "stray.parquet",
        "sales",
        "sales/",
        "sales/_SUCCESS",
        "sales/a.parquet",
        "sales/.a.parquet",
        "sales/a.PARQUET",
    ]
    keys += [
        "sales/_temporary/0/a.parquet",
        "sales/x_temporary/a",
        "_staging/x/a.parquet",
        "/a.parquet",
        "a//b/",
        "",
        "Sales/.env",
    ]
    partition_dirs = [
        "y=1/m=__HIVE_DEFAULT_PARTITION__",
        "a=b%3Dc+d%2541%e9%zz%",
        "a=",
        "a=b=c",
        "=b",
        "y=1/plain",
        "é=𝒳\n",
    ]
    keys += [
        f"parts/{partition_dir}/{name}.parquet"
        for partition_dir in partition_dirs
        for name in ("a", "b=1")
    ] + ["empty/", "x/_temporary"]
    choose = random.Random(3).choice
    rows = [
        (
            key,
            zone,
            choose([0, 1, 1048575, 1048576]),
            choose([None, "a", "A"]),
            choose(
                [
                    None,
                    timestamp_at_minute(0),
                    timestamp_at_minute(0),
                    timestamp_at_minute(1),
                ]
            ),
        )
        for zone in ("gold", "bronze", "Gold")
        for key in keys
    ]
    return table(
        {
            "object_key": TEXT,
            "zone_name": TEXT,
            "size_bytes": LONG,
            "etag": TEXT,
            "modified_at": TIME,
        },
        rows,
    )


def gold_footers() -> pa.Table:
    valid_types = [
        "float",
        "timestamp_ntz",
        "decimal(38,10)",
        "map<decimal(9,2),array<binary>>",
        "array<" * 30 + "string" + ">" * 30,
    ]
    valid_types += [
        'struct<string:float,rate_float:decimal(18,2),1st:struct<struct:int,size "xl":date>,unit price:string>'
    ]
    invalid_types = [
        "variant",
        "INT",
        "",
        "array<>",
        "array<int",
        "array<int>>",
        "array<int,int>",
        "map<int>",
        "map<int, int>",
        "struct<>",
    ]
    invalid_types += [
        "struct<int>",
        "struct<a:int,>",
        "struct<:int>",
        "array<a:int>",
        "array<array<interval day>>",
        "int,int",
        "decimal",
    ]
    invalid_types += [
        "xarray<int>",
        "tinyarray<int>",
        "array<int>int",
        "a:int",
        "int\n",
        "struct<a:int>array<int>",
    ]
    footer_schemas = {
        "no_slash.parquet": [("a", "bigint")],
        'o\'brien "é"/1': [
            (f'c "{i}"', spark_type) for i, spark_type in enumerate(valid_types)
        ],
        "bad/1": [
            ("fine", "int"),
            *((f"bad{i}", spark_type) for i, spark_type in enumerate(invalid_types)),
        ],
        "sales/0": None,
        "sales/1": [],
        "sales/2": [
            ("id", "int"),
            ("price", "float"),
            ("name", "string"),
            ("id", "tinyint"),
            ("new", None),
        ],
        "sales/3": [
            ("id", "int"),
            ("price", "float"),
            ("name", "string"),
            ("id", "tinyint"),
            ("new", None),
        ],
        "sales/y=1/4": [
            ("price", "double"),
            ("id", "smallint"),
            ("name", "int"),
            ("Name", "string"),
        ],
        "nameless/1": [("a", "int"), (None, "int"), None],
        "same/1": [("a", "int")],
        "grown/1": [("a", "int"), ("b", "date")],
        "unreadable/1": None,
        "/1": [("a", "int")],
    }
    schema = {
        "object_key": TEXT,
        "footer_columns": pa.list_(pa.struct({"col_name": TEXT, "spark_type": TEXT})),
    }
    return table(schema, footer_schemas.items())


def catalog_columns() -> pa.Table:
    sales_columns = [
        (1, "id", "int"),
        (2, "name", "string"),
        (3, "price", "double"),
        (5, "new", "int"),
        (7, "gone", "date"),
        (8, "id", "date"),
    ]
    rows = [("sales", *column) for column in sales_columns]
    rows += [
        (dataset, 1, "a", "int")
        for dataset in ("same", "grown", "nameless", "unreadable", "BAD")
    ]
    schema = {
        "dataset": TEXT,
        "col_no": INT,
        "col_name": TEXT,
        "spark_type": TEXT,
        "registered_at": TIME,
    }
    return table(schema, [(*row, timestamp_at_minute(0)) for row in rows])


def keyed_documents() -> pa.Table:
    bodies = [
        '{"a": {"n": 1, "N": 2.5, "É": true, "é": null, "x.y`": [1], "Article_Code": "7"}, "b": {}, "c": 3}',
        '{"a": {"n": "replaced"}, "a": {"n": 9007199254740993, "N": 1, "big": 18446744073709551616, "": {}}}',
        *(None, "", '{"a": {"n": 1}', '[{"n": 1}]', "<html>"),
    ]
    return table({"document_id": LONG, "body": TEXT}, enumerate(bodies))


def make_trade_tables() -> dict[str, pa.Table]:
    line_items = [
        (1, 10.0, 0.5),
        (1, 10.0, 0.5),
        (2, None, 0.1),
        (3, 5.0, None),
        (4, 1.0, 0.0),
        (5, 1.0, 0.0),
        (None, 1.0, 0.0),
        (9, 1.0, 0.0),
    ]
    orders = [
        (1, 1, datetime(2024, 1, 1)),
        (2, 1, None),
        (3, 2, timestamp_at_minute(0)),
        (4, None, timestamp_at_minute(0)),
        (5, 3, timestamp_at_minute(0)),
        (6, 1, timestamp_at_minute(0)),
    ]
    return {
        "lineitem": table(
            {
                "l_orderkey": LONG,
                "l_extendedprice": DOUBLE,
                "l_discount": DOUBLE,
                "l_partkey": LONG,
            },
            [
                (*line_item, part_key)
                for line_item, part_key in zip(line_items, cycle([1, 2, 1, 1, None, 9]))
            ],
        ),
        "part": table({"p_partkey": LONG, "p_type": TEXT}, [(1, "Tools"), (2, None)]),
        "orders": table(
            {"o_orderkey": LONG, "o_custkey": LONG, "o_orderdate": TIME}, orders
        ),
        "customer": table(
            {
                "c_custkey": LONG,
                "c_nationkey": INT,
                "c_mktsegment": TEXT,
            },
            [(1, 1, "Trade"), (2, 1, None), (3, None, "")],
        ),
        "nation": table(
            {"n_nationkey": INT, "n_name": TEXT, "n_regionkey": INT},
            [(1, "Norvale", 1)],
        ),
        "region": table({"r_regionkey": INT, "r_name": TEXT}, [(1, "North")]),
    }


def write(output_dir: Path, with_rows: bool = True) -> str:
    builders = [
        local_files,
        research,
        research_changes,
        firms,
        industries,
        colors,
        color_dumps,
    ]
    builders += [
        api_responses,
        page_responses,
        lake_objects,
        gold_footers,
        catalog_columns,
        keyed_documents,
    ]
    for name, arrow_table in (
        {builder.__name__: builder() for builder in builders} | make_trade_tables()
    ).items():
        parquet.write_table(
            arrow_table if with_rows else arrow_table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
