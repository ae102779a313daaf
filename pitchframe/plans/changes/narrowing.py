"""Prune scans of bucketed tables to the rows relevant to a batch of requests.

A small set of ids is pushed down as a filter, so the scan skips other buckets and row groups. A large set still
allows bucket pruning. Either way the result may contain extra rows, so use it as the join input, never instead of
the join. If the table isn't bucketed or sorted by the column, it is returned in full without evaluating the requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.name_keys import NAME_KEY
from pitchframe.operators.joins import build_id_filter
from pitchframe.schema import STORED_LAYOUTS, Layout, Tables
from pitchframe.sources.database import Database


def prefilter_by_ids(
    tables: Tables,
    name: str,
    column: str,
    requests: DataFrame,
    request_column: str | None = None,
) -> DataFrame:
    """Return a superset of the table's rows whose ``column`` matches an id in ``requests``.

    The ids are read from ``request_column``, which defaults to ``column``.
    """
    layout = STORED_LAYOUTS[name]
    bucket_spec = (
        tables.version.arrangements.get(name) if isinstance(tables, Database) else None
    )
    if not bucket_spec or column not in layout.lookups:
        return tables[name]
    ids = requests.select(
        F.col(request_column or column).try_cast("bigint").alias(column)
    ).dropna()
    if (condition := build_id_filter(ids.distinct(), column)) is not None:
        return tables[name].filter(condition)
    if column != layout.lookups[0]:
        return tables[name]
    bucket_dirs = bucket_spec.folders_of(ids, layout, tables.paths(name))
    return bucket_spec.read(tables.spark, layout, bucket_dirs).drop(NAME_KEY)


def prefilter_by_keys(tables: Tables, layout: Layout, requests: DataFrame) -> DataFrame:
    """Return a superset of the table's rows whose primary key appears in ``requests``."""
    key_columns = [
        column
        for column in layout.lookups
        if column in layout.key and column in requests.columns
    ]
    return (
        prefilter_by_ids(tables, layout.name, key_columns[0], requests)
        if key_columns
        else tables[layout.name]
    )
