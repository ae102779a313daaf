"""Validate and apply insert requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.text import collate_key
from pitchframe.ids import REPLAY_IDS, IdRange, generate_row_id
from pitchframe.operators.joins import lookup_join, lookup_aggregates
from pitchframe.plans.changes.change import Change, get_request_kind
from pitchframe.plans.changes.checks import validate_requests
from pitchframe.plans.changes.narrowing import prefilter_by_keys
from pitchframe.schema import STORED_LAYOUTS, Layout, Tables
from pitchframe.sources.scratch import materialize


def insert_rows(
    tables: Tables,
    name: str,
    requests: DataFrame,
    first_id: int | None = None,
    reserved_ids: IdRange = REPLAY_IDS,
) -> Change:
    """Append the requested rows that pass validation. A rejected request does not block later ones.

    For tables with generated ids, ``first_id`` is the lowest available id and ``reserved_ids`` are never assigned.
    The outcomes contain each request's cleaned values and, if it was inserted, its new id.
    """
    layout = STORED_LAYOUTS[name]
    if layout.generated_id and first_id is None:
        raise ValueError(f"Inserting into {name} needs first_id")
    fields = [field for field in layout.fields if field.name != layout.generated_id]
    existing = (
        tables[name]
        if layout.generated_id
        else prefilter_by_keys(tables, layout, requests)
    )
    df = _flag_key_conflicts(
        validate_requests(tables, layout, requests, fields), existing, layout
    )

    status = F.coalesce(
        "fault",
        F.when(
            F.col("taken") & F.lit(bool(layout.exclusive)), get_conflict_status(layout)
        ),
        F.when(F.col("orphan"), "unknown_parent"),
        F.when(F.col("taken"), get_conflict_status(layout)),
        F.lit("inserted"),
    )
    df = df.withColumns(
        {"kind": F.lit(get_request_kind("insert", name)), "status": status}
    )
    is_inserted = F.col("status") == "inserted"
    if layout.generated_id:
        df = df.withColumn(
            layout.generated_id,
            F.when(is_inserted, generate_row_id(requests, first_id, reserved_ids)),
        )
    outcomes = materialize(df.select("request_id", "kind", "status", *layout.columns))
    return Change(
        outcomes, append={name: outcomes.filter(is_inserted).select(*layout.columns)}
    )


def get_conflict_status(layout: Layout) -> str:
    """Return the status for a request that violates a unique constraint."""
    return "club_has_coach" if layout.exclusive else "duplicate_key"


def _flag_key_conflicts(
    df: DataFrame, existing: DataFrame, layout: Layout
) -> DataFrame:
    """Add a ``taken`` flag that is true if an existing row or an earlier valid request has the same key."""
    keys = [
        key
        for key in (
            () if layout.generated_id else layout.key,
            layout.unique,
            layout.exclusive,
        )
        if key
    ]
    if not keys:
        return df.withColumn("taken", F.lit(False))
    if len(keys) > 1:
        raise ValueError(
            f"{layout.name} has two keys of its own and can only be filled by a load"
        )

    key = collate_key(layout, keys[0])
    if keys[0] == layout.key:
        df = lookup_join(df, key, existing, key, held=F.lit(True))
    else:
        df = lookup_aggregates(df, existing, key, held=F.count("*"))
    df = materialize(df.withColumn("held", F.isnotnull("held")))
    valid_requests = df.filter("fault IS NULL AND NOT orphan AND NOT held")
    df = lookup_aggregates(df, valid_requests, key, first_request=F.min("request_id"))
    return df.withColumn("taken", F.expr("held OR first_request < request_id"))
