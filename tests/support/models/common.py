from __future__ import annotations

import re
from collections import defaultdict


def grouped(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def max_per_key(rows, key, order_by) -> list:
    return [max(group, key=order_by) for group in grouped(rows, key).values()]


def deduplicate_responses(tables, table_name: str) -> list:
    return list({row.response_id: row for row in tables.rows(table_name)}.values())


def arrival(response) -> tuple:
    return response.fetched_at, response.response_id


def parse_integer(text: str | None, bits: int = 64) -> int | None:
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    return int(text) if -(1 << bits - 1) <= int(text) < 1 << bits - 1 else None


def total(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def count_non_null(values) -> int:
    return sum(value is not None for value in values)
