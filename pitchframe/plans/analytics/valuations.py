"""Market value analytics: player chart data, squad values and transfer fee premiums."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.football import format_axis_label
from pitchframe.operators.joins import lookup_aggregates
from pitchframe.operators.ordered import as_of_join, with_running_totals
from pitchframe.schema import Tables

DATE_LABEL_COUNT = 8
AXIS_STEPS = 5
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2_000


def market_value_series(tables: Tables, player_id: int | None = None) -> DataFrame:
    """Return chart points with ``x`` and ``y`` normalised to [0, 1] for players with at least two valuations.

    Points are evenly spaced, oldest first. About eight per player are ``labelled`` with their date.
    """
    valuations = _get_valuations(tables, player_id)
    series = lookup_aggregates(
        with_running_totals(
            valuations, ["player_id"], ["market_value_date"], number=F.lit(1)
        ),
        valuations,
        ["player_id"],
        points=F.count("*"),
        low=F.min("market_value"),
        high=F.max("market_value"),
    ).withColumn("point_index", F.expr("int(number - 1)"))
    return series.filter("points >= 2").selectExpr(
        "player_id",
        "market_value_date",
        "market_value",
        "point_index",
        "point_index / (points - 1) AS x",
        "if(high = low, 0, double(market_value - low) / double(high - low)) AS y",
        f"point_index % greatest(points DIV {DATE_LABEL_COUNT}, 1) = 0 AS labelled",
    )


def compute_market_value_scale(
    tables: Tables, player_id: int | None = None
) -> DataFrame:
    """Compute six labelled y-axis ticks for each valuation chart. A constant series uses a range of 1."""
    ranges = _get_valuations(tables, player_id).groupBy("player_id")
    ranges = ranges.agg(
        F.min("market_value").alias("min_value"),
        F.max("market_value").alias("high"),
        F.count("*").alias("points"),
    )
    tick_value = F.expr(
        f"min_value + (max_value - min_value) * level_index / {AXIS_STEPS}"
    )
    return (
        ranges.filter("points >= 2")
        .selectExpr(
            "player_id",
            f"explode(sequence(0, {AXIS_STEPS})) AS level_index",
            "min_value",
            "CAST(if(high = min_value, min_value + 1, high) AS decimal(16,2)) AS max_value",
        )
        .withColumn("level_value", tick_value.cast("decimal(18,3)"))
        .withColumn("level_label", format_axis_label(F.col("level_value")))
    )


def club_squad_values(tables: Tables, as_of: date) -> DataFrame:
    """Value each club's current squad using each player's latest valuation on or before ``as_of``."""
    history = tables["market_values"].filter(F.col("market_value_date") <= as_of)
    latest_values = history.groupBy("player_id").agg(
        F.max_by("market_value", "market_value_date").alias("value")
    )
    players = (
        tables["players"]
        .filter(F.isnotnull("club_id"))
        .join(latest_values, "player_id", "left")
    )
    value_desc_key = F.when(
        F.isnotnull("value"), F.struct((-F.col("value")).alias("order"), "player_id")
    )
    squads = players.groupBy("club_id").agg(
        F.count("*").alias("squad_size"),
        F.count("value").alias("valued_players"),
        F.sum("value").alias("total_value"),
        F.min(value_desc_key)["player_id"].alias("top_player_id"),
        F.max("value").alias("top_value"),
    )
    clubs = (
        tables["clubs"].select("club_id", "club_name").join(squads, "club_id", "left")
    )
    return clubs.fillna(0, ["squad_size", "valued_players", "total_value"])


def transfer_fee_vs_value(tables: Tables) -> DataFrame:
    """Join each transfer to the player's valuation as of the transfer date and compute the fee ``premium``."""
    transfers = tables["transfers"].select(
        "transfer_id", "player_id", "transfer_date", "transfer_fee"
    )
    transfers_with_value = as_of_join(
        transfers,
        tables["market_values"],
        ["player_id"],
        at="transfer_date",
        since="market_value_date",
        row_id="transfer_id",
    )
    return transfers_with_value.withColumn(
        "premium", F.col("transfer_fee") - F.col("market_value")
    )


def estimate_value_quantiles(tables: Tables) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of valuations by year and position category."""
    players = tables["players"].selectExpr(
        "player_id", "coalesce(position_category, 'unknown') AS position_category"
    )
    quantiles = F.percentile_approx(
        "market_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        tables["market_values"]
        .join(players, "player_id")
        .groupBy(F.year("market_value_date").alias("value_year"), "position_category")
        .agg(
            F.count("*").alias("valuation_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def _get_valuations(tables: Tables, player_id: int | None) -> DataFrame:
    valuations = tables["market_values"]
    return (
        valuations
        if player_id is None
        else valuations.filter(F.col("player_id") == player_id)
    )
