from __future__ import annotations

import math
import re
from collections import Counter
from decimal import Decimal

from pyarrow import parquet

from tests.support.models.common import parse_integer, grouped, count_non_null

PASSTHROUGH_TYPE_PATTERN = r"tinyint|smallint|int|bigint|double|boolean|date|timestamp|decimal\([0-9]+,[0-9]+\)"
SQL_TYPE_MAPPING = {
    "string": "varchar",
    "float": "double",
    "binary": "varbinary",
    "timestamp_ntz": "timestamp",
}


def quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def split_outside_brackets(text: str) -> list[str]:
    parts, depth = [""], 0
    for character in text:
        depth += (character in "<(") - (character in ">)")
        if character == "," and depth == 0:
            parts.append("")
        else:
            parts[-1] += character
    return parts


def sql_type(text: str | None) -> str | None:
    if text is None or re.fullmatch(PASSTHROUGH_TYPE_PATTERN, text):
        return text
    complex_match = re.fullmatch(r"(array|map|struct)<(.+)>", text)
    if not complex_match:
        return SQL_TYPE_MAPPING.get(text)
    outer_type = complex_match[1]
    parts = split_outside_brackets(complex_match[2])
    if outer_type == "struct":
        fields = [
            (name, sql_type(spark_type))
            for name, _, spark_type in (part.partition(":") for part in parts)
        ]
        return (
            f"row({', '.join(f'{quote_identifier(name)} {dtype}' for name, dtype in fields)})"
            if all(map(all, fields))
            else None
        )
    inner_types = [sql_type(part) for part in parts]
    return (
        f"{outer_type}({', '.join(inner_types)})"
        if all(inner_types) and len(inner_types) == {"array": 1, "map": 2}[outer_type]
        else None
    )


def map_column_types(tables):
    spark_types = (
        column["spark_type"]
        for file in tables.rows("gold_footers")
        for column in file.footer_columns or []
        if column
    )
    return [
        (dtype, count, sql_type(dtype))
        for dtype, count in Counter(spark_types).items()
        if dtype is not None
    ]


def get_first_file_per_dataset(tables) -> dict:
    files = [
        file
        for file in tables.rows("gold_footers")
        if "/" in file.object_key and file.footer_columns
    ]
    groups = grouped(files, lambda file: file.object_key.split("/")[0])
    return {
        dataset: min(group, key=lambda file: file.object_key)
        for dataset, group in groups.items()
    }


def get_footer_columns(file) -> list[tuple]:
    return [
        tuple(column.values()) if column else (None, None)
        for column in file.footer_columns
    ]


def quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def try_build_ddl(
    dataset: str, columns: list[tuple], extra_properties: str = ""
) -> tuple:
    if unsupported_columns := [
        name for name, dtype in columns if name is None or sql_type(dtype) is None
    ]:
        return None, unsupported_columns[0]
    column_defs = ", ".join(
        f"{quote_identifier(name)} {sql_type(dtype)}" for name, dtype in columns
    )
    properties = f"external_location = {quoted(f's3a://gold/{dataset}/')}, format = 'PARQUET'{extra_properties}"
    return (
        f"CREATE TABLE IF NOT EXISTS minio.gold.{quote_identifier(dataset)} ({column_defs}) WITH ({properties})",
        None,
    )


def generate_ddl(tables):
    for dataset, file in get_first_file_per_dataset(tables).items():
        yield dataset, len(file.footer_columns), *try_build_ddl(
            dataset, get_footer_columns(file)
        )


def publish_shared_catalog(tables):
    files = get_first_file_per_dataset(tables)
    catalog = grouped(
        sorted(tables.rows("catalog_columns"), key=lambda c: c.col_no),
        lambda c: c.dataset,
    )
    for dataset in catalog.keys() - files.keys():
        yield dataset, "orphaned", f"s3a://gold/{dataset}/", [], None
    for dataset, file in files.items():
        partition_columns = [
            folder.split("=")[0]
            for folder in file.object_key.split("/")[1:-1]
            if folder.find("=") > 0
        ]
        columns = [
            column
            for column in get_footer_columns(file)
            if column[0] not in partition_columns
        ]
        columns += [(name, "string") for name in partition_columns]
        partition_property, sync_statements = "", []
        if partition_columns:
            partition_property = (
                f", partitioned_by = ARRAY[{', '.join(map(quoted, partition_columns))}]"
            )
            sync_statements = [
                f"CALL minio.system.sync_partition_metadata('gold', {quoted(dataset)}, 'FULL')"
            ]
        ddl, unsupported_column = try_build_ddl(dataset, columns, partition_property)
        registered_columns = [
            (column.col_name, column.spark_type) for column in catalog[dataset]
        ]
        if registered_columns in (columns, get_footer_columns(file)):
            action = "keep"
            statements = sync_statements if registered_columns == columns else []
        elif ddl is None:
            action, statements = "unsupported", []
        elif catalog[dataset]:
            action, statements = "drifted", []
        else:
            action = "create"
            statements = [ddl, *sync_statements]
        yield dataset, action, f"s3a://gold/{dataset}/", statements, unsupported_column


def profile_gold_columns(tables):
    for name, values in (
        parquet.read_table(f"{tables.folder}/research.parquet").to_pydict().items()
    ):
        non_null = [value for value in values if value is not None]
        numbers = [
            float(value)
            for value in non_null
            if type(value) in (int, float, Decimal) and not math.isnan(value)
        ]
        lengths = [len(value) for value in non_null if isinstance(value, str)]
        distinct = {value if value == value else "NaN" for value in non_null}
        min_max_stats = (
            min(numbers, default=None),
            max(numbers, default=None),
            max(lengths, default=None),
        )
        yield name, len(values), len(values) - len(non_null), len(
            distinct
        ), *min_max_stats


def audit_research_copy(tables):
    def simulate_round_trip(name: str, value):
        if name == "project_code":
            return None if parse_integer(value) is None else str(parse_integer(value))
        if isinstance(value, Decimal):
            return Decimal(repr(float(value)))
        return None if value == "" else value

    for name, values in (
        parquet.read_table(f"{tables.folder}/research.parquet").to_pydict().items()
    ):
        mismatches = [
            simulate_round_trip(name, value)
            for value in values
            if value == value != simulate_round_trip(name, value)
        ]
        yield name, len(values) - len(mismatches), mismatches.count(
            None
        ), count_non_null(mismatches), 0


def sql_views_metadata(tables):
    view_query = "SELECT research_id, firm_name, spend FROM research JOIN firms USING (firm_id) WHERE stage = 'active'"
    relations = [
        ("research", "table", "FROM research"),
        ("firms", "table", "FROM firms"),
        ("active_projects", "view", view_query),
    ]
    for name, relation_type, query in relations:
        [(n_rows,)] = tables.sql(f"SELECT count(*) FROM ({query})")[1]
        for position, (column, dtype, *_) in enumerate(
            tables.sql(f"DESCRIBE {query}")[1], 1
        ):
            yield name, relation_type, position, column, {
                "VARCHAR": "string",
                "INTEGER": "int",
            }.get(dtype, dtype.lower()), n_rows
