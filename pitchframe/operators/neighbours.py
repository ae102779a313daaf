"""Exact k-nearest-neighbour search in three dimensions, without a cross join.

1. Sort the points in Z-order, which mostly preserves spatial locality. The distance to the k-th nearest
   point in a window over that order is an upper bound on the search radius for the true k nearest. A second,
   shifted Z-order tightens the bound for points that the first one separates from their neighbours.
2. Search that radius in a grid whose cell width is close to the radius. Dense regions use fine grids and
   sparse regions use coarse grids, so each search has few candidates. All points are shuffled only into
   heavily queried grids; for the remaining grids, they are first filtered to the queried cells.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchframe.operators.ordered import with_lookback_columns
from pitchframe.sources.scratch import materialize

AXES = ("x", "y", "z")

_Z_ORDER_BITS = 21
_EVERYWHERE = 2.0**100
_ROUNDING_MARGIN = 2.0**-40
_CELL = ["width", *(f"cell_{axis}" for axis in AXES)]

# Queries on rarely used grids use quarter-width cells, so they scan only the edge of a dense cluster.
_MOST_FINE_SEARCHES = 500
_MOST_BROADCAST_CELLS = 500_000


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return each point's k nearest other points as ``id``, ``rank`` (1-based), ``neighbour_id`` and ``distance``.

    ``points`` must have a unique ``id`` and finite ``x``, ``y`` and ``z``. Ties are broken by lowest id.
    """
    points = materialize(points.select("id", *AXES))

    # Among points with identical coordinates, only the first k + 1 can be a neighbour of any point.
    duplicate_rank = F.row_number().over(Window.partitionBy(*AXES).orderBy("id"))
    candidates = materialize(
        points.withColumn("rank", duplicate_rank).filter(F.col("rank") <= k + 1)
    )
    colocated = candidates.filter(F.col("rank") <= k).withColumnRenamed(
        "id", "neighbour_id"
    )
    duplicate_pairs = (
        points.join(candidates, "id", "left_anti")
        .join(colocated, list(AXES))
        .withColumn("distance", F.lit(0.0))
    )

    nearest_first = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    neighbours = _join_within_radius(
        materialize(_with_search_radius(candidates.drop("rank"), k))
    )
    neighbours = neighbours.withColumn(
        "rank", F.row_number().over(nearest_first)
    ).filter(F.col("rank") <= k)
    columns = ("id", "rank", "neighbour_id", "distance")
    return neighbours.select(*columns).union(duplicate_pairs.select(*columns))


def _with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add a ``radius`` containing at least k other points, and the next power of two as the cell ``width``."""
    half_window = 2 * k

    def collect_nearby_points(window: WindowSpec) -> dict[str, Column]:
        return {
            "nearby": F.collect_list(F.struct(*AXES)).over(
                window.rowsBetween(-half_window, half_window)
            )
        }

    df = points.withColumn("radius", F.lit(_EVERYWHERE))
    for shift in (0.0, 1 / 3):
        df = df.select("id", *AXES, "radius", _z_order(shift).alias("z_order"))
        df = with_lookback_columns(
            df,
            [],
            ["z_order", "id"],
            collect_nearby_points,
            depth=half_window,
            sized_by=points,
        )
        kth_distance = F.get(F.sort_array(F.transform("nearby", _distance_to)), k)
        df = df.withColumn("radius", F.least("radius", kth_distance))
    margin = _ROUNDING_MARGIN * F.greatest(
        F.lit(1.0), "radius", *(F.abs(axis) for axis in AXES)
    )
    return (
        df.select("id", *AXES, "radius")
        .withColumn("radius", F.col("radius") + margin)
        .withColumn("width", F.pow(2, F.ceil(F.log2("radius"))))
    )


def _searches_and_residents(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the query rows (one per cell a point's radius overlaps) and the candidate points keyed by grid cell."""
    use_fine_grid = F.col("width").isin(
        _split_grid_widths(points, _MOST_FINE_SEARCHES)[0]
    )
    queries = points.withColumn(
        "width", F.when(use_fine_grid, F.col("width") / 4).otherwise(F.col("width"))
    )
    for axis in AXES:
        cell_range = f"sequence(floor(({axis} - radius) / width), floor(({axis} + radius) / width))"
        queries = queries.withColumn(f"cell_{axis}", F.explode(F.expr(cell_range)))
    squared_distances = (
        f"pow(greatest(cell_{axis} * width - {axis}, {axis} - (cell_{axis} + 1) * width, 0), 2)"
        for axis in AXES
    )
    queries = materialize(
        queries.filter(f"sqrt({' + '.join(squared_distances)}) <= radius")
    )

    def assign_cells(widths: list[float]) -> DataFrame:
        cells = {f"cell_{axis}": F.floor(F.col(axis) / F.col("width")) for axis in AXES}
        indexed = points.withColumn(
            "width", F.explode(F.lit(widths).cast("array<double>"))
        ).withColumns(cells)
        return indexed.select(*_CELL, F.struct("id", *AXES).alias("other"))

    rare_widths, common_widths = _split_grid_widths(queries, _MOST_BROADCAST_CELLS)
    queried_cells = F.broadcast(
        queries.filter(F.col("width").isin(rare_widths)).select(*_CELL).distinct()
    )
    return queries, assign_cells(common_widths).unionByName(
        assign_cells(rare_widths).join(queried_cells, _CELL, "left_semi")
    )


def _split_grid_widths(df: DataFrame, max_rows: int) -> tuple[list[float], list[float]]:
    """Split grid widths into the least frequent, covering at most ``max_rows`` rows in total, and the rest.

    Widths are powers of two between the rounding margin and ``_EVERYWHERE``, so there are few enough to collect.
    """
    width_counts = sorted(
        (count, width) for width, count in df.groupBy("width").count().collect()
    )
    rare_count = sum(
        running_total <= max_rows
        for running_total in accumulate(count for count, _ in width_counts)
    )
    return [width for _, width in width_counts[:rare_count]], [
        width for _, width in width_counts[rare_count:]
    ]


def _join_within_radius(points: DataFrame) -> DataFrame:
    """Pair each point with every other point within its search radius."""
    queries, candidates = _searches_and_residents(points)
    # Force a sort-merge join: both sides are many times larger than their files, so neither is safe to broadcast.
    return (
        queries.join(candidates.hint("merge"), _CELL)
        .select(
            "id",
            "radius",
            F.col("other.id").alias("neighbour_id"),
            _distance_to(F.col("other")).alias("distance"),
        )
        .filter("distance <= radius AND neighbour_id <> id")
    )


def _z_order(shift: float) -> Column:
    """Build a Z-order sort key: the shifted point's unit cube, then the interleaved bits of its offset in that cube."""

    def spread_bits(coord: Column) -> Column:
        # Parsing binary digits as octal inserts two zero bits between adjacent bits.
        bits = F.floor((coord - F.floor(coord)) * (2**_Z_ORDER_BITS - 1))
        return F.conv(F.bin(bits), 8, 10).cast("bigint")

    coords = {axis: F.col(axis) + shift for axis in AXES}
    x, y, z = map(spread_bits, coords.values())
    cube = (F.floor(coord).alias(f"cube_{axis}") for axis, coord in coords.items())
    return F.struct(*cube, (4 * x + 2 * y + z).alias("bits"), *AXES)


def _distance_to(other: Column) -> Column:
    dx, dy, dz = (other[axis] - F.col(axis) for axis in AXES)
    return F.sqrt(dx * dx + dy * dy + dz * dz)
