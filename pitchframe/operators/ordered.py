"""Window operations that stay parallel on skewed keys.

A window function processes all rows of a key in one task. These operators first check whether any key is
too large for that, and use a plain window if none is. Otherwise they range-partition the rows, in window
order, into slices of roughly equal size, and prepend a few *carry-over* rows to each slice to represent
the preceding data. Sampling only determines the slice boundaries; the results are exact either way.

``order`` always names columns that sort ascending and uniquely identify a row within its key. ``sized_by``
is a DataFrame used to estimate skew: it should be cheaper to scan than the input and have roughly as many
rows per key, or more.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchframe.operators.joins import union_all
from pitchframe.session import get_max_group_rows
from pitchframe.sources.scratch import materialize

MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 32
_SEED = 0

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def with_lookback_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    build_columns: WindowColumns,
    *,
    depth: int = 1,
    among: Column | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add window columns that depend on the current row and the ``depth`` preceding rows.

    If ``among`` is given, the lookback covers the last ``depth`` preceding rows that satisfy that predicate,
    however far back they are.
    """
    slices = _slice_if_skewed(rows, keys, order, sized_by)
    if slices is None:
        return rows.withColumns(
            dict(build_columns(Window.partitionBy(*keys).orderBy(*order)))
        )

    candidates = slices.unfinished if among is None else slices.unfinished.filter(among)
    latest_first = Window.partitionBy(*keys, "_slice").orderBy(
        *(F.desc(name) for name in order)
    )
    carryover = candidates.withColumn("_from_end", F.row_number().over(latest_first))
    carryover = carryover.filter(F.col("_from_end") <= depth).drop("_from_end")
    return slices.apply(build_columns, carryover, order, depth)


def with_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    value: Column,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows of the same key as ``output_col``."""

    def build_previous_value(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {output_col: F.last(value, ignorenulls=True).over(preceding_window)}

    return with_lookback_columns(
        rows,
        keys,
        order,
        build_previous_value,
        among=value.isNotNull(),
        sized_by=sized_by,
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sized_by: DataFrame | None = None,
    **amounts: Column,
) -> DataFrame:
    """Add a per-key cumulative sum of each integer amount, including the current row."""

    def build_totals(window: WindowSpec) -> dict[str, Column]:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {name: F.sum(name).over(cumulative_window) for name in amounts}

    rows = rows.withColumns(
        {name: amount.cast("bigint") for name, amount in amounts.items()}
    )
    slices = _slice_if_skewed(rows, keys, order, sized_by)
    if slices is None:
        return rows.withColumns(build_totals(Window.partitionBy(*keys).orderBy(*order)))

    subtotals = slices.unfinished.groupBy(*keys, "_slice", "_last_slice")
    subtotals = subtotals.agg(*(F.sum(name).alias(name) for name in amounts))
    carryover = subtotals.withColumns(
        build_totals(Window.partitionBy(*keys).orderBy("_slice"))
    )
    return slices.apply(build_totals, carryover, ["_slice"], depth=1)


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    row_id: str,
) -> DataFrame:
    """Join each row to the latest ``history`` row with the same key and ``since`` <= ``at``.

    ``history`` must be unique on key and ``since``, and ``row_id`` breaks ties between rows with the same key
    and ``at``. Both sides are unioned into one timeline to avoid joining each row to its key's full history.
    """
    history_cols = [name for name in history.columns if name not in keys]
    timeline = union_all(
        [
            history.select(
                *keys, F.col(since).alias(at), F.struct(*history_cols).alias("_entry")
            ),
            rows.withColumn("_asks", F.lit(True)),
        ]
    )
    timeline = with_previous_value(
        timeline, keys, [at, "_asks", row_id], "_latest", F.col("_entry")
    )
    return timeline.filter("_asks").select(*rows.columns, "_latest.*")


@lru_cache(maxsize=16)
def crowded_ids(rows: DataFrame, id_column: str, limit: int) -> tuple[int, ...]:
    """Return the integer ids estimated to exceed ``limit`` rows, so only those need the costlier skew handling.

    Returns at most ``MAX_SLICES`` ids, most frequent first. Cached so a loop samples the same DataFrame only once.
    """
    fraction = min(1.0, _SAMPLES_PER_SLICE / limit)
    sample_counts = (
        rows.select(id_column)
        .sample(fraction, _SEED)
        .dropna()
        .groupBy(id_column)
        .count()
    )
    skewed_ids = sample_counts.filter(F.col("count") > limit * fraction).orderBy(
        F.desc("count")
    )
    return tuple(row[0] for row in skewed_ids.take(MAX_SLICES))


@dataclass(frozen=True)
class _SlicedRows:
    """Rows tagged with a ``_slice`` id. ``unfinished`` holds those whose key extends to a later ``_last_slice``."""

    rows: DataFrame
    unfinished: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def apply(
        self,
        build_columns: WindowColumns,
        carryover: DataFrame,
        carryover_order: Sequence[str],
        depth: int,
    ) -> DataFrame:
        """Compute window columns per slice, copying each carry-over row forward until ``depth`` newer ones replace it."""
        key_window = Window.partitionBy(*self.keys).orderBy(*carryover_order)
        last_target_slice = F.coalesce(
            F.lead("_slice", depth).over(key_window), "_last_slice"
        )
        carryover = carryover.withColumn("_last_slice", last_target_slice)
        carryover = carryover.withColumn(
            "_slice", F.explode(F.sequence(F.col("_slice") + 1, "_last_slice"))
        )

        combined = union_all(
            [self.rows.withColumn("_own", F.lit(True)), carryover.drop("_last_slice")]
        )
        window = Window.partitionBy(*self.keys, "_slice").orderBy("_own", *self.order)
        return (
            combined.withColumns(dict(build_columns(window)))
            .filter("_own")
            .drop("_slice", "_own")
        )


def _slice_if_skewed(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sized_by: DataFrame | None = None,
) -> _SlicedRows | None:
    limit = get_max_group_rows(rows.sparkSession)
    max_key_rows, total_rows = _estimate_row_counts(
        rows if sized_by is None else sized_by, tuple(keys), limit
    )
    if max_key_rows <= limit:
        return None

    rows_per_slice = max(limit, total_rows / MAX_SLICES)
    key = F.struct(*keys) if keys else F.lit(0)
    sort_key = F.struct(key.alias("key"), F.struct(*order).alias("order"))
    boundaries = _compute_slice_boundaries(
        rows.select(sort_key.alias("place")), rows_per_slice
    )
    sliced = materialize(
        _assign_slice_ids(rows, sort_key, boundaries).withColumn("_key", key)
    )

    # Safe to broadcast: there are fewer than MAX_SLICES boundaries, and only keys at a boundary span slices.
    spans = boundaries.select(F.posexplode("places")).groupBy(
        F.col("col.key").alias("_key")
    )
    spans = spans.agg((F.max("pos") + 1).alias("_last_slice"))
    non_final_rows = sliced.join(F.broadcast(spans), "_key").filter(
        "_slice < _last_slice"
    )
    return _SlicedRows(sliced.drop("_key"), non_final_rows.drop("_key"), keys, order)


@lru_cache(maxsize=16)
def _estimate_row_counts(
    rows: DataFrame, keys: tuple[str, ...], limit: int
) -> tuple[float, float]:
    """Estimate the largest key's row count and the total. Cached so a loop samples the same DataFrame only once."""
    fraction = min(1.0, _SAMPLES_PER_SLICE / limit)
    sample_counts = rows.select(*keys).sample(fraction, _SEED).groupBy(*keys).count()
    max_count, total_count = sample_counts.agg(F.max("count"), F.sum("count")).first()
    return (max_count or 0) / fraction, (total_count or 0) / fraction


def _compute_slice_boundaries(sort_keys: DataFrame, rows_per_slice: float) -> DataFrame:
    """Return a single row with the ordered array of sort keys at which a new slice starts."""
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    stride = max(1, round(rows_per_slice * fraction))
    sample = sort_keys.sample(fraction, _SEED).limit(MAX_SLICES * stride)
    sorted_sample = F.sort_array(F.collect_list("place"))
    boundaries = F.filter(
        sorted_sample, lambda _, index: (index > 0) & (index % stride == 0)
    )
    return materialize(sample.agg(boundaries.alias("places")))


def _assign_slice_ids(
    rows: DataFrame, sort_key: Column, boundaries: DataFrame
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row's sort key, using binary search."""
    boundary_count = boundaries.select(F.size("places")).first()[0]
    rows = rows.withColumns({"_place": sort_key, "_slice": F.lit(0)})
    for power in reversed(range(boundary_count.bit_length())):
        candidate_slice = F.col("_slice") + 2**power
        boundary_reached = F.try_element_at(
            boundaries.scalar(), candidate_slice
        ) <= F.col("_place")
        rows = rows.withColumn(
            "_slice",
            F.when(boundary_reached, candidate_slice).otherwise(F.col("_slice")),
        )
    return rows.drop("_place")
