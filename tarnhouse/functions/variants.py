"""Strict, typed access to JSON stored in Spark's variant type.

`from_json` and `get_json_object` coerce numbers to strings and accept malformed documents. These accessors return
a value only if it has the requested JSON type, and null otherwise. Paths are written like `$.time.updated`.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.text import bind

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value, unless the session already sets this option.

    The setting is session-wide and read at execution time, so it cannot be restored before the query runs.
    """
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")


def parse_strict_json(text: Column, data_type: str = "variant") -> Column:
    """Parse `text` if it is exactly one valid JSON value matching `data_type`; otherwise return null.

    `data_type` is `variant` or `array<variant>`. Valid JSON is never treated as invalid because of its size or depth:
    input that the fast parser rejects is reparsed without limits, and fails the job if it cannot fit in a variant.

    Spark's parser ignores anything after the first value. To detect trailing content, the text's own hash is
    appended as a sentinel, which the parser reaches only if the value ends cleanly.
    """
    sentinel = F.xxhash64(text)

    def wrap_with_sentinel(prefix: str, separator: str, suffix: str) -> Column:
        return F.concat(
            F.lit(prefix),
            text,
            F.lit(separator),
            sentinel.cast("string"),
            F.lit(suffix),
        )

    def sentinel_matches(wrapped: Column) -> Column:
        return (
            F.from_json(wrapped, "seal bigint", _STRICT_JSON_OPTIONS)["seal"]
            == sentinel
        )

    # Only a single JSON value is valid both as an object member's value and as the contents of an array.
    as_member = wrap_with_sentinel('{"value":', ',"seal":', "}")
    as_element = wrap_with_sentinel('{"value":[', '],"seal":', "}")
    matches_type = F.lit(True) if data_type == "variant" else text.rlike(r"\A\s*+\[")
    fallback_value = F.from_json(
        as_member, f"value {data_type}", {**_STRICT_JSON_OPTIONS, "mode": "FAILFAST"}
    )["value"]

    def unwrap_value(pair: Column) -> Column:
        fast_value = F.when(
            _try_cast_variant("bigint", pair, "$[1]") == sentinel,
            _try_cast_variant(data_type, pair, "$[0]"),
        )
        is_valid = (
            matches_type & sentinel_matches(as_member) & sentinel_matches(as_element)
        )
        return F.when(pair.isNotNull(), fast_value).when(is_valid, fallback_value)

    return bind(F.try_parse_json(wrap_with_sentinel("[", ",", "]")), unwrap_value)


def _try_cast_variant(data_type: str, value: Column, path: str | None) -> Column:
    return (
        value.try_cast(data_type)
        if path is None
        else F.try_variant_get(value, path, data_type)
    )


def _variant_type_string(value: Column, path: str | None) -> Column:
    return F.schema_of_variant(
        value if path is None else F.try_variant_get(value, path, "variant")
    )


def members(value: Column, path: str | None = None) -> Column:
    """Extract a JSON object as a map from keys to variants."""
    return _try_cast_variant("map<string,variant>", value, path)


def elements(value: Column, path: str | None = None) -> Column:
    """Extract a JSON array as an array of variants."""
    return _try_cast_variant("array<variant>", value, path)


def is_object(value: Column, path: str | None = None) -> Column:
    # Only an object can be cast to a struct, and using a single absent field keeps the cast cheap.
    return _try_cast_variant("struct<`_`:variant>", value, path).isNotNull()


def string(value: Column, path: str | None = None) -> Column:
    # Any value can be cast to string, but only a string can be cast to binary.
    return _try_cast_variant("binary", value, path).cast("string")


def boolean(value: Column, path: str | None = None) -> Column:
    return F.when(
        _variant_type_string(value, path) == "BOOLEAN",
        _try_cast_variant("boolean", value, path),
    )


def extract_integer(value: Column, path: str | None = None) -> Column:
    """Extract a JSON number that fits in 64 bits and is written without a fraction or exponent."""
    return F.when(
        _variant_type_string(value, path) == "BIGINT",
        _try_cast_variant("bigint", value, path),
    )


def number(value: Column, path: str | None = None) -> Column:
    """Extract any JSON number as a double."""
    return F.when(
        ~_variant_type_string(value, path).isin("STRING", "BOOLEAN"),
        _try_cast_variant("double", value, path),
    )


def _lookup_type_name(value: Column, type_names: dict[str, str]) -> Column:
    lookup = F.expr(
        "map("
        + ", ".join(
            f"'{spark_type[:3]}', '{name}'" for spark_type, name in type_names.items()
        )
        + ")"
    )
    return lookup[F.substring(F.schema_of_variant(value), 1, 3)]


def json_type(value: Column) -> Column:
    """Return the JSON type name of a value."""
    container_types = {"OBJECT": "object", "ARRAY": "array"}
    numeric_types = {"BIGINT": "number", "DECIMAL": "number", "DOUBLE": "number"}
    return _lookup_type_name(
        value,
        {
            **container_types,
            **numeric_types,
            "STRING": "string",
            "BOOLEAN": "boolean",
            "VOID": "null",
        },
    )


def column_kind(value: Column) -> Column:
    """Return the name of the Spark column type for a value, or null for JSON null."""
    container_types = {"OBJECT": "struct", "ARRAY": "array"}
    numeric_types = {"BIGINT": "bigint", "DECIMAL": "double", "DOUBLE": "double"}
    return _lookup_type_name(
        value,
        {**container_types, **numeric_types, "STRING": "string", "BOOLEAN": "boolean"},
    )
