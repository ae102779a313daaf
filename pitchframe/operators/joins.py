"""Join and union helpers shared by the plans.

None of them forces a broadcast. Any table can grow, so Spark picks the join strategy from size statistics,
and adaptive query execution (AQE) splits skewed partitions.
"""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_PUSHED_IDS = 1_000

JoinKey = Sequence[Column | str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def constant_rows(
    spark: SparkSession, rows: Sequence[Sequence[str]], *columns: str
) -> DataFrame:
    """Build a small DataFrame of string literals inlined in the plan, so reports can list entries with no data."""
    rows_json = F.lit(json.dumps([dict(zip(columns, row)) for row in rows]))
    schema = f"array<struct<{', '.join(f'{name}: string' for name in columns)}>>"
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(F.from_json(rows_json, schema))
    )


def lookup_join(
    rows: DataFrame,
    key: JoinKey,
    other: DataFrame,
    other_key: JoinKey,
    /,
    **values: Column | str,
) -> DataFrame:
    """Left join ``values`` from ``other`` onto ``rows``. Unmatched rows get nulls.

    ``other`` must be unique on the join key. Its remaining columns may share names with those of ``rows``.
    """
    key_aliases = [f"_key_{index}" for index in range(len(key))]
    projection = {**dict(zip(key_aliases, other_key, strict=True)), **values}
    lookup_df = other.select(
        *(_to_column(value).alias(name) for name, value in projection.items())
    )
    join_condition = [
        _to_column(key_col) == F.col(name) for key_col, name in zip(key, key_aliases)
    ]
    return rows.join(lookup_df, join_condition, "left").drop(*key_aliases)


def aggregate_for_skew_join(
    rows: DataFrame, key: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return one row per key, with optional aggregates, for joining to a potentially skewed DataFrame.

    AQE splits skewed partitions only when both join sides come directly from a shuffle, and a plain
    aggregate would reuse its existing partitioning. The redundant grouping column forces that shuffle.
    """
    group_cols = [*key, F.isnull(key[0]).alias("_redundant")]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated = (
        rows.groupBy(*group_cols).agg(*agg_exprs)
        if agg_exprs
        else rows.select(*group_cols).distinct()
    )
    return aggregated.drop("_redundant")


def lookup_aggregates(
    rows: DataFrame, other: DataFrame, key: JoinKey, /, **aggregates: Column
) -> DataFrame:
    """Aggregate ``other`` by key and left join the result onto ``rows``. Unmatched rows get nulls.

    Unlike a window function, this never moves all rows of a key into a single task.
    """
    key_cols = {
        f"_group_{index}": _to_column(key_col) for index, key_col in enumerate(key)
    }
    aggregated = aggregate_for_skew_join(
        other.withColumns(key_cols), list(key_cols), **aggregates
    )
    return lookup_join(
        rows, key, aggregated, list(key_cols), **{name: name for name in aggregates}
    )


def flag_matched(
    rows: DataFrame, key: JoinKey, other: DataFrame, other_key: JoinKey, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``other``, which must be unique on the key."""
    return lookup_join(
        rows, key, other, other_key, **{flag_col: F.lit(True)}
    ).withColumn(flag_col, F.isnotnull(flag_col))


def anti_join(
    rows: DataFrame, key: JoinKey, other: DataFrame, other_key: JoinKey
) -> DataFrame:
    """Return the rows whose key has no match in ``other``."""
    key_aliases = [f"_key_{index}" for index in range(len(key))]
    join_condition = [
        _to_column(key_col) == F.col(name) for key_col, name in zip(key, key_aliases)
    ]
    return rows.join(
        other.select(*other_key).toDF(*key_aliases), join_condition, "left_anti"
    )


def first_per_key(rows: DataFrame, key: JoinKey, *order: Column | str) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Each task shuffles only its first row per key."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def build_id_filter(ids_df: DataFrame, id_column: str) -> Column | None:
    """Build an IN predicate from the integer ids in ``ids_df``, or return None if there are too many.

    The predicate is pushed down to the Parquet scan, so looking up one league or player avoids shuffling
    a fact table and skips unrelated row groups.
    """
    ids = ids_df.select(id_column).dropna().take(MAX_PUSHED_IDS + 1)
    return (
        is_in_ids(id_column, [row[0] for row in ids])
        if len(ids) <= MAX_PUSHED_IDS
        else None
    )


def is_in_ids(id_column: str, ids: Sequence[int]) -> Column:
    return (
        F.expr(f"{id_column} IN ({', '.join(f'{id_value:d}' for id_value in ids)})")
        if ids
        else F.lit(False)
    )


def filter_by_ids(rows: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Keep rows whose integer id is in ``ids_df``, using an IN filter for small id sets and a semi join otherwise."""
    condition = build_id_filter(ids_df, id_column)
    if condition is None:
        return rows.join(
            aggregate_for_skew_join(ids_df, [id_column]), id_column, "left_semi"
        ).select(*rows.columns)
    return rows.filter(condition)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
