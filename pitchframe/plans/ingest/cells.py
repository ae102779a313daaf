"""Unpivot a delivery to one row per field or key, so a single scan can validate feeds with different layouts."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.csv import extract_fields
from pitchframe.schema import FEED_LAYOUTS, Layout
from pitchframe.sources.delivery import Delivery

_RULE_SCHEMA = """struct<place: int, name: string, kind: string, sql_type: string, required: boolean,
                  max_length: int, choices: array<string>>"""


@dataclass(frozen=True)
class CellSource:
    """A per-record array of ``entries``, plus the helper columns computed once per header (``from_header``)."""

    from_header: Mapping[str, Column]
    entries: Column


def cells(delivery: Delivery, *sources: CellSource) -> DataFrame:
    """Explode each record into one row per source entry. A malformed record yields one row with a null ``name``.

    Each row has its validation rule, whether it is present in the file header (``delivered``) and the ``value``,
    with null markers converted to null.
    """
    records = delivery.records(
        **{
            name: column
            for source in sources
            for name, column in source.from_header.items()
        }
    )
    entries = F.concat(*(source.entries for source in sources))
    line_columns = ("line_id", "feed", "file_name", "line_text")
    exploded = records.select(
        *line_columns, F.inline_outer(F.when(F.isnotnull("fields"), entries))
    )
    return exploded.selectExpr(
        *line_columns, "rule.*", "index >= 0 AS delivered", "value"
    )


def column_cell_source(delivery: Delivery, trim: bool) -> CellSource:
    """Build a source with one cell per declared column, with its position in the layout as ``place``."""
    rules = lookup_layout_metadata(
        delivery,
        _RULE_SCHEMA,
        lambda layout: [vars(f) | {"place": i} for i, f in enumerate(layout.fields)],
    )
    indexes = F.transform(rules, lambda rule: _index_in_header(rule["name"]))
    return CellSource(
        {"indexes": indexes},
        _zip_entries(
            rules, F.col("indexes"), extract_fields("fields", "indexes", trim)
        ),
    )


def key_cell_source(
    delivery: Delivery, kind: str, get_key_columns: Callable[[Layout], Sequence[str]]
) -> CellSource:
    """Build a source with one cell of the given ``kind`` holding the raw key values as a JSON array.

    Files that are missing any key column yield no cell.
    """
    rules = lookup_layout_metadata(
        delivery,
        _RULE_SCHEMA,
        lambda layout: [{"name": ",".join(get_key_columns(layout)), "kind": kind}],
    )
    indexes = F.transform(
        lookup_layout_metadata(delivery, "string", get_key_columns), _index_in_header
    )
    entries = _zip_entries(
        rules,
        F.array(F.array_min(kind)),
        F.array(F.to_json(extract_fields("fields", kind))),
    )
    return CellSource(
        {kind: indexes}, F.when(F.array_min(kind) >= 0, entries).otherwise(F.array())
    )


def lookup_layout_metadata(
    delivery: Delivery, element_type: str, get_metadata: Callable[[Layout], Sequence]
) -> Column:
    """Look up ``get_metadata(layout)`` for each row's feed in a map literal embedded in the query plan."""
    metadata_json = json.dumps(
        {feed: get_metadata(FEED_LAYOUTS[feed]) for feed in delivery.feeds}
    )
    return F.from_json(F.lit(metadata_json), f"map<string, array<{element_type}>>")[
        F.col("feed")
    ]


def _zip_entries(rules: Column, indexes: Column, values: Column) -> Column:
    return F.arrays_zip(
        rules.alias("rule"), indexes.alias("index"), values.alias("value")
    )


def _index_in_header(name: Column) -> Column:
    """Return the zero-based index of a column in the file header, or -1 if it is missing."""
    return F.array_position("names", name).cast("int") - 1
