"""Merge a change data capture (CDC) log into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.operators.groups import get_latest_per_key


def apply_changes(
    target: DataFrame, changes: DataFrame, key: str, version: str
) -> DataFrame:
    """Apply inserts, updates and deletes to `target`, tolerating out-of-order and duplicate changes.

    Each change is a full row with a non-null `version`, plus `change_id` and `is_deleted`. The highest version per
    key wins. On a tie, changes take precedence over the target row, and the highest `change_id` over other changes.
    Two anti-joins select the output rows, so a small log is applied without shuffling the target rows' values.
    """
    old = target.alias("old")
    new = get_latest_per_key(changes, [key], [version, "change_id"]).alias("new")
    same_key = F.col(f"old.{key}") == F.col(f"new.{key}")
    target_is_newer = F.coalesce(
        F.col(f"old.{version}") > F.col(f"new.{version}"), F.lit(False)
    )
    unchanged = old.join(new, same_key & ~target_is_newer, "left_anti")
    upserts = new.where("NOT is_deleted").join(
        old, same_key & target_is_newer, "left_anti"
    )
    return unchanged.union(upserts.select(*target.columns))
