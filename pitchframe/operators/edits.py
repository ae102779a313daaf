"""Represent table changes as signed rows: -1 for each before image and +1 for each after image.

An update has one of each. Such a change set, called an *edit*, is enough for a writer to find the affected files
and for a stream to retract the old rows from its aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.operators.joins import MAX_PUSHED_IDS, anti_join
from pitchframe.operators.sieves import Sieve, cast_key_columns
from pitchframe.schema import Layout

SIGN_COLUMN = "sign"


def added(rows: DataFrame, layout: Layout) -> DataFrame:
    return rows.select(*layout.columns, F.lit(1).alias(SIGN_COLUMN))


def removed(rows: DataFrame, layout: Layout) -> DataFrame:
    return rows.select(*layout.columns, F.lit(-1).alias(SIGN_COLUMN))


def track_changes(rows: DataFrame, layout: Layout) -> DataFrame:
    """Snapshot each row's current values in ``old_row`` so that later changes can be detected."""
    return rows.withColumn("old_row", F.struct(*layout.columns))


def edit_from_tracked(
    rows: DataFrame, layout: Layout, is_deleted: Column | None = None
) -> DataFrame:
    """Build an edit from rows tracked with ``track_changes``. Rows with a null ``old_row`` are inserts."""
    new_row = F.struct(*layout.columns)
    return edit_from_pairs(
        rows.withColumn(
            "new_row", new_row if is_deleted is None else F.when(~is_deleted, new_row)
        )
    )


def edit_from_pairs(pairs: DataFrame) -> DataFrame:
    """Build the edit that replaces each ``old_row`` with its ``new_row``. Either may be null."""
    changes = pairs.filter("NOT old_row <=> new_row").selectExpr(
        f"stack(2, old_row, -1, new_row, 1) AS (side, {SIGN_COLUMN})"
    )
    return changes.filter("side IS NOT NULL").select("side.*", SIGN_COLUMN)


def apply_edit(target: DataFrame, layout: Layout, edit: DataFrame) -> DataFrame:
    """Apply an edit to a table, or to any subset of it that contains all affected rows."""
    unchanged = anti_join(
        target, layout.key, edit.filter(F.col(SIGN_COLUMN) < 0), layout.key
    )
    return unchanged.select(*layout.columns).union(
        edit.filter(F.col(SIGN_COLUMN) > 0).select(*layout.columns)
    )


def apply_materialised_edit(
    target: DataFrame, layout: Layout, edit: DataFrame
) -> DataFrame:
    """Like ``apply_edit``, for an edit that is cheap to re-read. Shuffles few unaffected rows, even for large edits."""
    deletes = edit.filter(F.col(SIGN_COLUMN) < 0)
    key = cast_key_columns(layout)
    if (count := edit.count()) <= MAX_PUSHED_IDS:
        return apply_edit(target, layout, edit)
    key_filter = Sieve.of(deletes, key, count)
    return (
        key_filter.stopped(target, key)
        .select(*layout.columns)
        .union(apply_edit(key_filter.passed(target, key), layout, edit))
    )
