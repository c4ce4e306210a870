from __future__ import annotations

import csv
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from fnmatch import fnmatchcase
from types import SimpleNamespace

import numpy as np

from tests.support.models.common import (
    parse_integer,
    max_per_key,
    grouped,
    count_non_null,
    total,
)

FIELDS = ("year", "firm_id", "industry_code", "area", "variable", "units", "value")


def base_name(file) -> str:
    return file.file_path.split("/")[-1]


def is_number(text: str) -> bool:
    return bool(
        re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    )


def has_thousands_separators(text: str) -> bool:
    return bool(re.fullmatch(r"[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?", text))


def parse_float(text: str | None) -> float | None:
    with np.errstate(over="ignore"):
        return float(np.float32(text)) if text and is_number(text.strip(" ")) else None


def parse_numbered_lines(content: bytes) -> list[tuple[int, list[str]]]:
    lines = (
        line.removesuffix("\r")
        for line in content.decode("utf-8-sig", "replace").split("\n")
    )
    return [
        (line_no, next(csv.reader([line])))
        for line_no, line in enumerate(lines, 1)
        if line
    ]


def records(tables) -> list[SimpleNamespace]:
    files = [
        file
        for file in tables.rows("local_files")
        if fnmatchcase(base_name(file), "annual-enterprise-*.csv")
    ]
    return [
        SimpleNamespace(
            file=file,
            line_no=line_no,
            **{name: text or None for name, text in zip(FIELDS, fields + [""] * 7)},
        )
        for file in max_per_key(
            files, base_name, lambda file: (file.modified_at, file.file_path)
        )
        for line_no, fields in parse_numbered_lines(file.file_bytes)[1:]
    ]


def aggregate_values(group) -> tuple:
    values = [parse_float(record.value) for record in group]
    return len(values), count_non_null(values), total(values)


def promote_annual_enterprise(tables):
    for r in records(tables):
        string_fields = r.industry_code, r.area, r.variable, r.units
        yield parse_integer(r.year, 32), parse_integer(
            r.firm_id
        ), *string_fields, parse_float(r.value)


def stream_survey_files(tables):
    for key, group in grouped(
        records(tables), lambda r: (parse_integer(r.year, 32), r.variable)
    ).items():
        yield *key, *aggregate_values(group)


def survey_yearly_growth(tables):
    groups = grouped(
        records(tables),
        lambda r: (r.industry_code, r.variable, parse_integer(r.year, 32)),
    )
    totals = {
        key: aggregate_values(group) for key, group in groups.items() if None not in key
    }
    for (code, variable, year), aggregates in totals.items():
        current = aggregates[2]
        previous = totals.get((code, variable, year - 1), [None] * 3)[2]
        yield code, variable, year, *aggregates, (
            current / previous if current is not None and (previous or 0) > 0 else None
        )


def refresh_lake_and_query(tables):
    outlays_by_year = grouped(
        (r for r in records(tables) if r.variable == "Research outlay"),
        lambda r: parse_integer(r.year, 32),
    )
    projects_by_year = grouped(
        tables.rows("research"),
        lambda project: project.started_on and project.started_on.year,
    )
    for year in {*outlays_by_year, *projects_by_year} - {None}:
        spend = total(project.spend for project in projects_by_year[year])
        yield year, *aggregate_values(outlays_by_year[year]), len(
            projects_by_year[year]
        ), (None if spend is None else float(spend))


def find_unknown_keys(tables):
    firms, industries, projects = map(tables.rows, ("firms", "industries", "research"))
    firm_ids = {f.firm_id for f in firms}
    industry_ids = {i.industry_id for i in industries}
    foreign_key_checks = [
        ("research", "firm_id", [p.firm_id for p in projects], firm_ids),
        ("research", "industry_id", [p.industry_id for p in projects], industry_ids),
        ("firms", "owner_id", [f.owner_id for f in firms], firm_ids),
        ("firms", "industry_id", [f.industry_id for f in firms], industry_ids),
        (
            "figures",
            "Firm_id",
            [parse_integer(r.firm_id) for r in records(tables)],
            firm_ids,
        ),
        (
            "figures",
            "Industry_code",
            [r.industry_code for r in records(tables)],
            {i.industry_code for i in industries},
        ),
    ]
    for table, column, values, valid_keys in foreign_key_checks:
        unmatched_counts = Counter(
            value for value in values if value is not None and value not in valid_keys
        )
        yield from (
            (table, column, str(value), n_rows)
            for value, n_rows in unmatched_counts.items()
        )


def audit_value_casts(tables):
    def classify_cast(record) -> str:
        text = (record.value or "").strip(" ")
        if text in ("", "C", "S"):
            return "withheld" if text else "missing"
        if re.fullmatch(r"[+-]?[0-9]+", text) and parse_float(text) != int(text):
            return "rounded"
        return (
            "number"
            if is_number(text)
            else "grouped" if has_thousands_separators(text) else "other"
        )

    for key, group in grouped(
        records(tables), lambda r: (r.variable, classify_cast(r))
    ).items():
        yield *key, len(group), len({record.file.file_path for record in group})


def promote_via_silver(tables):
    def trim(text):
        return (text or "").strip(" ")

    def get_business_key(r):
        return (
            parse_integer(trim(r.year), 32),
            parse_integer(trim(r.firm_id)),
            trim(r.variable) or None,
        )

    def parse_amount(text):
        if not (is_number(text) or has_thousands_separators(text)):
            return None
        amount = Decimal(text.replace(",", ""))
        in_range = abs(amount) < Decimal("9999999999999999.995")
        return amount.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0 if in_range else None

    valid_records = [
        record for record in records(tables) if None not in get_business_key(record)
    ]
    for r in max_per_key(
        valid_records,
        get_business_key,
        lambda r: (r.file.modified_at, r.file.file_path, r.line_no),
    ):
        yield *get_business_key(r), parse_amount(trim(r.value)), trim(r.value) in (
            "C",
            "S",
        ), base_name(r.file)


def decode_utf8(content: bytes) -> str | None:
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None


def read_objects(tables):
    for file in tables.rows("local_files"):
        if file.file_path.lower().endswith((".txt", ".csv")):
            text = decode_utf8(file.file_bytes)
            text_summary = (None, None, None)
            if text is not None:
                lines = text.split("\n")
                text_summary = (
                    len(text),
                    len(lines) - (lines[-1] == ""),
                    lines[0].removesuffix("\r"),
                )
            yield file.file_path, len(file.file_bytes), text is not None, *text_summary


def make_format_checker(date_format: str):
    def matches_format(text: str) -> bool:
        try:
            return datetime.strptime(text, date_format).strftime(date_format) == text
        except ValueError:
            return False

    return matches_format


CSV_TYPES = {
    "int": lambda text: parse_integer(text, 32) is not None,
    "bigint": lambda text: parse_integer(text) is not None,
    "double": is_number,
    "boolean": lambda text: text.lower() in ("true", "false"),
    "date": make_format_checker("%Y-%m-%d"),
    "timestamp": make_format_checker("%Y-%m-%d %H:%M:%S"),
}


def infer_csv_schemas(tables):
    for file in tables.rows("local_files"):
        if not file.file_path.endswith(".csv") or not decode_utf8(file.file_bytes):
            continue
        lines = [fields for _, fields in parse_numbered_lines(file.file_bytes)]
        for index, name in enumerate(lines[0] if lines else []):
            values = [
                fields[index]
                for fields in lines[1:]
                if len(fields) > index and fields[index]
            ]
            matching_types = (
                dtype
                for dtype, can_parse in CSV_TYPES.items()
                if values and all(map(can_parse, values))
            )
            yield file.file_path, index + 1, name, len(values), next(
                matching_types, "string"
            )


def promote_mixed_csv(tables):
    cells = []
    for file in max_per_key(
        tables.rows("local_files"),
        base_name,
        lambda file: (file.modified_at, file.file_path),
    ):
        key = base_name(file)
        if (
            key.endswith(".csv")
            and len(key.encode()) <= 255
            and decode_utf8(file.file_bytes)
        ):
            header, *lines = [
                fields for _, fields in parse_numbered_lines(file.file_bytes)
            ] or [[]]
            for fields in lines:
                record = dict(reversed(list(zip(map(str.lower, header), fields))))
                non_empty_fields = filter(all, record.items())
                cells += [
                    SimpleNamespace(key=key, name=name, text=text)
                    for name, text in non_empty_fields
                ]
    for name, column in grouped(cells, lambda cell: cell.name).items():
        dtype = next(
            (
                dtype
                for dtype, can_parse in CSV_TYPES.items()
                if all(can_parse(cell.text) for cell in column)
            ),
            "string",
        )
        parse = {"int": int, "bigint": int, "double": float, "boolean": str.lower}.get(
            dtype, str
        )
        for key, file_cells in grouped(column, lambda cell: cell.key).items():
            yield key, name, dtype, len(file_cells), len(
                {parse(cell.text) for cell in file_cells}
            )
