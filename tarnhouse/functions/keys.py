"""Column expressions for object storage keys (`/`-delimited paths)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.functions.text import is_full_match

# Placeholder for null in Hive-style `name=value` partition paths.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

MAX_NAME_BYTES = 255


def base_name(key: Column) -> Column:
    return F.substring_index(key, "/", -1)


def top_name(key: Column) -> Column:
    return F.substring_index(key, "/", 1)


def parent_prefix(key: Column) -> Column:
    """Return the key up to and including its last slash, or an empty string if it has none."""
    return F.left(key, F.length(key) - F.length(base_name(key)))


def extension(key: Column) -> Column:
    """Return the lowercase file extension, or null if the base name has no dot after its first character."""
    has_extension = F.locate(".", base_name(key), 2) > 0
    return F.when(has_extension, F.lower(F.substring_index(key, ".", -1)))


def is_safe_relative_key(key: Column) -> Column:
    """Check that a key stays within its base directory: no segment is empty, `.` or `..`."""
    return ~key.rlike(r"(?:\A|/)\.{0,2}(?:/|\z)")


def is_hidden(key: Column) -> Column:
    """Check whether any segment starts with an underscore or a dot, which makes table readers skip the object."""
    return key.rlike(r"(?:\A|/)[._]")


def is_data_file(key: Column) -> Column:
    """Check whether a zone-relative key is a Parquet data file in a dataset."""
    return key.endswith(".parquet") & key.contains("/") & ~is_hidden(key)


def is_valid_file_name(key: Column) -> Column:
    return ~key.rlike(r"[/\x00]|\A\.{0,2}\z") & (F.octet_length(key) <= MAX_NAME_BYTES)


def sharded_path(key: Column) -> Column:
    """Map a key to a path under one of 256 hash prefixes. `key_from_sharded_path` is the inverse.

    A single directory can only be listed by one task, and object stores throttle requests per prefix. Keys that
    are not valid file names are percent-encoded and split into short segments, with a tilde ending each directory.
    """
    shard = F.substring(F.md5(key), 1, 2)
    encoded = F.concat(
        shard,
        F.lit("~/"),
        F.regexp_replace(F.url_encode(key), ".{200}", "$0~/"),
        F.lit(".key"),
    )
    return F.when(
        is_valid_file_name(key) & ~key.rlike(r"\p{Cntrl}"), F.concat_ws("/", shard, key)
    ).otherwise(encoded)


def key_from_sharded_path(path: Column) -> Column:
    """Recover the original key from a path produced by `sharded_path`."""
    decoded = F.url_decode(F.regexp_replace(path, r"\A..~/|~/|\.key\z", ""))
    return F.when(path.like("__~/%"), decoded).otherwise(base_name(path))


def decode_partition_value(text: Column) -> Column:
    """Decode each `%XX` escape in a partition value to the character with that code. `NULL_PARTITION` becomes null."""

    def unescape(token: Column) -> Column:
        character = F.char(F.conv(F.substring(token, 2, 2), 16, 10).cast("int"))
        return F.when(is_full_match(token, r"%\p{XDigit}{2}"), character).otherwise(
            token
        )

    tokens = F.regexp_extract_all(text, F.lit(r"%\p{XDigit}{2}|[^%]+|%"), 0)
    return F.when(
        text != NULL_PARTITION, F.array_join(F.transform(tokens, unescape), "")
    )
