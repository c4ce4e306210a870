from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from types import NoneType, SimpleNamespace

from tests.support.models.common import (
    arrival,
    parse_integer,
    deduplicate_responses,
    max_per_key,
    grouped,
)
from tests.support.models.files import base_name

INVALID_JSON = object()
EPOCH = datetime(1970, 1, 1)


def parse_json(text: str | None):
    def refuse(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=refuse)
    except (TypeError, ValueError):
        return INVALID_JSON


def at(value, kind: type, *path: str):
    """The value at a path if it has the JSON type; `float` stands for any number."""
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    if kind is float and type(value) is int:
        return float(value)
    if kind is int and type(value) is int:
        return parse_integer(str(value))
    return value if type(value) is kind else None


def parse_iso_time(text: str | None) -> datetime | None:
    try:
        time = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return (
        time.astimezone(UTC).replace(tzinfo=None)
        if time.tzinfo and "T" in text
        else None
    )


def parse_snapshots(tables) -> list[SimpleNamespace]:
    parsed = (
        SimpleNamespace(**vars(r), document=parse_json(r.body))
        for r in deduplicate_responses(tables, "api_responses")
    )
    return [
        r for r in parsed if r.http_status == 200 and r.document is not INVALID_JSON
    ]


def entries(snapshot) -> dict:
    return at(snapshot.document, dict, "bpi") or {}


def get_latest_snapshots(tables) -> dict:
    return {
        r.object_key: r
        for r in max_per_key(parse_snapshots(tables), lambda r: r.object_key, arrival)
    }


def ingest_json_api(tables):
    landed = get_latest_snapshots(tables)
    for key, group in grouped(
        deduplicate_responses(tables, "api_responses"), lambda r: r.object_key
    ).items():
        answered, stored = [r for r in group if r.http_status == 200], (
            None,
            None,
            None,
        )
        if key in landed:
            bpi = at(landed[key].document, dict, "bpi")
            chart = at(landed[key].document, str, "chartName")
            stored = landed[key].response_id, chart, None if bpi is None else len(bpi)
        yield key, len(group), len(group) - len(answered), sum(
            parse_json(r.body) is INVALID_JSON for r in answered
        ), *stored


def ingest_all_sources(tables):
    files = tables.rows("local_files")
    pages = tables.rows("page_responses")
    good_pages = {
        r.object_key for r in pages if r.http_status == 200 and r.body is not None
    }
    yield "file", len(files), len(set(map(base_name, files)) - {"", ".", ".."})
    yield "sql", len(tables.rows("research")), len(tables.rows("research"))
    yield "html", len({r.object_key for r in pages}), len(good_pages)
    yield "api", len({r.object_key for r in tables.rows("api_responses")}), len(
        get_latest_snapshots(tables)
    )
    yield "collection", len(tables.rows("colors")), len(tables.rows("colors"))


def entry_to_row(entry) -> tuple:
    return *(
        at(entry, str, name) for name in ("code", "symbol", "rate", "description")
    ), at(entry, float, "rate_float")


def promote_api_rates(tables):
    for snapshot in get_latest_snapshots(tables).values():
        yield from (
            entry_to_row(entry)
            for entry in entries(snapshot).values()
            if isinstance(entry, dict)
        )


def promote_inferred_records(tables):
    snapshots = get_latest_snapshots(tables).values()
    records = [
        (name, entry)
        for r in snapshots
        for name, entry in entries(r).items()
        if isinstance(entry, dict)
    ]

    def column(field: str) -> list:
        values = [entry.get(field) for _, entry in records]
        kinds = {
            float if type(value) is int and at(value, int) is None else type(value)
            for value in values
        }
        if kinds - {NoneType} in ({int}, {bool}):
            return values
        convert = float if kinds <= {int, float, NoneType} else as_text
        return [None if value is None else convert(value) for value in values]

    return zip(
        [name for name, _ in records],
        *map(column, sorted({field for _, entry in records for field in entry})),
    )


def promote_keyed_documents(tables):
    feeds = (
        at(parse_json(feed.body), dict) or {} for feed in tables.rows("keyed_documents")
    )
    records = [
        record for feed in feeds for record in feed.values() if isinstance(record, dict)
    ]
    taken = {"article_code"}
    yield "article_code", "string", len(records)
    for field in sorted({field for record in records for field in record}):
        values, name = [
            record[field] for record in records if record.get(field) is not None
        ], field or "_"
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        kinds = sorted(
            {
                "float" if type(v) is int and at(v, int) is None else type(v).__name__
                for v in values
            }
        )
        types = {
            "int": "bigint",
            "bool": "boolean",
            "float": "double",
            "float int": "double",
        }
        yield name, types.get(" ".join(kinds), "string"), len(values)


def as_text(value) -> str:
    if isinstance(value, str):
        return value
    if isinstance(value, float) and "e" in repr(value):
        digits, exponent = repr(value).split("e")
        return f"{float(digits)}E{int(exponent)}"
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False).removesuffix(
        ".0"
    )


def validate_api_payloads(tables):
    for r in deduplicate_responses(tables, "api_responses"):
        bpi = at(parse_json(r.body), dict, "bpi")
        if r.http_status != 200:
            yield r.response_id, (
                "no_answer" if r.http_status is None else "bad_status"
            ), None, None
        elif bpi is None:
            yield r.response_id, (
                "invalid_json" if parse_json(r.body) is INVALID_JSON else "no_bpi"
            ), None, None
        else:
            n_bad = sum(
                None in entry_to_row(entry) or entry["code"] != name
                for name, entry in bpi.items()
            )
            yield r.response_id, (
                "bad_entry" if n_bad else "ok" if bpi else "empty_bpi"
            ), len(bpi), n_bad


def quoted_at(snapshot) -> datetime | None:
    return parse_iso_time(at(snapshot.document, str, "time", "updatedISO"))


def read_json_documents(tables):
    for r in parse_snapshots(tables):
        if isinstance(r.document, dict):
            texts = (
                at(r.document, str, *path)
                for path in (["chartName"], ["disclaimer"], ["time", "updated"])
            )
            age = quoted_at(r) and int((r.fetched_at - quoted_at(r)).total_seconds())
            yield r.response_id, *texts, quoted_at(r), age, at(
                r.document, float, "bpi", "QAX", "rate_float"
            )


def object_to_rows(tables):
    names = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    for r in parse_snapshots(tables):
        for key, entry in entries(r).items():
            for name, value in (at(entry, dict) or {}).items():
                text = json.dumps(value) if isinstance(value, bool) else at(value, str)
                yield r.response_id, key, name, names.get(
                    type(value), "null"
                ), text, at(value, float)


def extract_quotes(tables) -> list[tuple]:
    found = (
        (
            at(r.document, str, "chartName"),
            currency,
            quoted_at(r),
            at(entry, float, "rate_float"),
            r.response_id,
        )
        for r in parse_snapshots(tables)
        for currency, entry in entries(r).items()
    )
    return [quote for quote in found if None not in quote]


def stream_api_rates(tables):
    return {quote[:4] for quote in extract_quotes(tables)}


def daily_rate_candles(tables):
    kept = sorted(
        max_per_key(
            extract_quotes(tables), lambda quote: quote[:3], lambda quote: quote[4]
        )
    )
    closes = {}
    for (chart, currency, day), group in grouped(
        kept, lambda quote: (*quote[:2], quote[2].date())
    ).items():
        rates = [quote[3] for quote in group]
        candle = rates[0], max(rates), min(rates), rates[-1], len(rates)
        yield chart, currency, day, *candle, closes.get((chart, currency))
        closes[chart, currency] = rates[-1]


def read_dump_documents(tables) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(
            document=document,
            id=document_id(document),
            version=(dump.dumped_at, dump.object_key, no),
        )
        for dump in tables.rows("color_dumps")
        for no, document in enumerate(at(parse_json(dump.dump_json), list) or [], 1)
        if isinstance(document, dict)
    ]


def document_id(document) -> str | None:
    return (
        at(document, str, "_id", "$oid")
        if isinstance(document.get("_id"), dict)
        else at(document, str, "_id")
    )


def get_color_and_value(found) -> tuple:
    return at(found.document, str, "color"), at(found.document, str, "value")


def promote_colors(tables):
    return [
        (found.id, *get_color_and_value(found)) for found in read_dump_documents(tables)
    ]


def unwrap_extended_json(tables):
    def long(value):
        return (
            parse_integer(at(value, str, "$numberLong"))
            if isinstance(value, dict)
            else at(value, int)
        )

    def date(value):
        if isinstance(value, str):
            return parse_iso_time(value) if value.endswith("Z") else None
        try:
            return EPOCH + timedelta(milliseconds=long(value))
        except (TypeError, OverflowError):
            return None

    for found in read_dump_documents(tables):
        oid = at(found.document, str, "_id", "$oid") or ""
        created = (
            EPOCH + timedelta(seconds=int(oid[:8], 16))
            if re.fullmatch("[0-9a-fA-F]{24}", oid)
            else None
        )
        added = date((at(found.document, dict, "added") or {}).get("$date"))
        yield *found.version[1:], found.id, created, long(
            found.document.get("uses")
        ), added


def stream_collection_upsert(tables):
    for key, versions in grouped(
        read_dump_documents(tables), lambda found: found.id
    ).items():
        last = max(versions, key=lambda found: found.version)
        if key is not None:
            yield key, *get_color_and_value(last), *last.version[:2], len(versions)


def reconcile_collection(tables):
    old = {row[0]: row[1:3] for row in stream_collection_upsert(tables)}
    new = {color.oid: (color.color, color.hex_value) for color in tables.rows("colors")}
    for key in {*old, *new}:
        if old.get(key) != new.get(key):
            change = (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            )
            yield key, change, *old.get(key, (None, None)), *new.get(key, (None, None))


def infer_json_schema(tables):
    names = {
        dict: "struct",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "double",
        float: "double",
    }
    documents = defaultdict(set)
    kinds = defaultdict(list)

    def visit(value, path: str, version):
        documents[path].add(version)
        if value is not None:
            kinds[path].append(
                names[type(value)] if at(value, int) is None else "bigint"
            )
        for name, member in (at(value, dict) or {}).items():
            visit(member, f"{path}.{name}", version)
        for element in at(value, list) or []:
            visit(element, f"{path}[]", version)

    for found in read_dump_documents(tables):
        for name, value in found.document.items():
            visit(value, name, found.version)
    for path, having in documents.items():
        seen = sorted(set(kinds[path]))
        merged = (
            seen[0]
            if len(seen) == 1
            else "double" if seen == ["bigint", "double"] else "string"
        )
        yield path, len(having), len(kinds[path]), ",".join(seen), merged


def sql_json_fns(tables):
    for firm in tables.rows("firms"):
        profile = parse_json(firm.profile_json)
        listed = at(profile, bool, "listed")
        site = at(profile, str, "contact", "site")
        markets = at(profile, list, "markets")
        n_markets = None if markets is None else len(markets)
        first = at(markets[0], str) if markets else None
        summary = json.dumps(
            {"id": firm.firm_id, "listed": listed, "markets": n_markets},
            separators=(",", ":"),
        )
        yield firm.firm_id, isinstance(
            profile, dict
        ), listed, site, n_markets, first, summary
