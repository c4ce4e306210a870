"""Convert Spark type strings and identifiers to the syntax used by other SQL engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.functions.text import is_full_match

# Spark types that have a different name in portable SQL, and those that keep the same name.
RENAMED_TYPES = {
    "string": "varchar",
    "float": "double",
    "binary": "varbinary",
    "timestamp_ntz": "timestamp",
}
UNCHANGED_TYPES = (
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "double",
    "boolean",
    "date",
    "timestamp",
)

_SCALAR = (
    "(?:"
    + "|".join([*RENAMED_TYPES, *UNCHANGED_TYPES, r"decimal\([0-9]+,[0-9]+\)"])
    + ")"
)
_TYPE_START = r"(?<![^<,:])"
_TYPE_END = r"(?![^,>])"
_FIELD = f"[^<>,:]++:{_SCALAR}{_TYPE_END}"
_FLAT_CONTAINER = (
    f"(?:array<{_SCALAR}>|map<{_SCALAR},{_SCALAR}>|struct<{_FIELD}(?:,{_FIELD})*+>)"
)

# Applied in order to a type that is known to be portable. A trailing colon distinguishes field names from types.
_TYPE_REWRITE_RULES = (
    *(
        (f"{_TYPE_START}{name}{_TYPE_END}", portable)
        for name, portable in RENAMED_TYPES.items()
    ),
    ('"', '""'),
    ("(?<=[<,])([^<>,:]++):", '"$1" '),
    (",(?![0-9])", ", "),
    ("struct<", "row<"),
)


def is_portable(spark_type: Column) -> Column:
    """Check whether a type string is well formed and all its types, including nested ones, have portable names."""

    def collapse_innermost(text: Column, _: Column) -> Column:
        return F.regexp_replace(
            text, f"{_TYPE_START}{_FLAT_CONTAINER}{_TYPE_END}", "int"
        )

    opening_brackets = F.regexp_extract_all(spark_type, F.lit("<"), 0)
    return is_full_match(
        F.aggregate(opening_brackets, spark_type, collapse_innermost), _SCALAR
    )


def to_portable_type(spark_type: Column) -> Column:
    """Convert a Spark type string to portable SQL, or return null if it is not portable.

    For example, `struct<tags:array<string>>` becomes `row("tags" array(varchar))`.
    """
    sql_type = spark_type
    for pattern, replacement in _TYPE_REWRITE_RULES:
        sql_type = F.regexp_replace(sql_type, pattern, replacement)
    return F.when(is_portable(spark_type), F.translate(sql_type, "<>", "()"))


def _escape_and_quote(text: Column, quote: str) -> Column:
    return F.concat(
        F.lit(quote), F.replace(text, F.lit(quote), F.lit(quote * 2)), F.lit(quote)
    )


def sql_identifier(name: Column) -> Column:
    return _escape_and_quote(name, '"')


def sql_string(text: Column) -> Column:
    return _escape_and_quote(text, "'")
