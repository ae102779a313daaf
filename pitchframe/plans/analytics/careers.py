"""Player career analytics: totals, club spells, recent form and similar players."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchframe.operators.joins import union_all
from pitchframe.operators.neighbours import nearest_neighbours
from pitchframe.operators.ordered import with_lookback_columns
from pitchframe.schema import Tables

FORM_MATCHES = 5
WORKLOAD_DAYS = 28
MIN_CAREER_MINUTES = 900

_CAREER_TOTAL_COLUMNS = {
    "appearances": "appearance_count",
    "goals": "goal_count",
    "assists": "assist_count",
    "minutes_played": "play_time",
}


def player_career_totals(tables: Tables) -> DataFrame:
    """Return one row of career totals per player. Each table is aggregated before it is joined."""
    summaries = [
        _aggregate_season_totals(tables),
        tables["match_performances"]
        .groupBy("player_id")
        .agg(
            F.expr(
                "try_divide(double(sum(performance_rating)), count(performance_rating)) AS mean_rating"
            )
        ),
        tables["market_values"]
        .groupBy("player_id")
        .agg(F.max("market_value").alias("peak_value")),
        tables["transfers"]
        .groupBy("player_id")
        .agg(F.count("*").alias("transfer_count")),
    ]
    careers = tables["players"].select("player_id")
    for summary in summaries:
        careers = careers.join(summary, "player_id", "left")
    return careers.fillna(
        0, ["season_rows", *_CAREER_TOTAL_COLUMNS, "transfer_count"]
    ).selectExpr(
        "player_id",
        "season_rows",
        *_CAREER_TOTAL_COLUMNS,
        "CASE WHEN minutes_played > 0 THEN 90D * goals / minutes_played END AS goals_per_90",
        "mean_rating",
        "peak_value",
        "transfer_count",
    )


def player_club_spells(tables: Tables) -> DataFrame:
    """Return each player's club spells, from one transfer to the next, with matches and minutes played.

    Same-day transfers are deduplicated by keeping the highest id. Transfers and matches are first aggregated
    to one row per player and day, so the number of days bounds the size of each window partition.
    """
    transfers = tables["transfers"].groupBy(
        "player_id", F.col("transfer_date").alias("day")
    )
    transfers = transfers.agg(F.max_by("new_club_id", "transfer_id").alias("club_id"))
    timeline = union_all(
        [
            transfers,
            _aggregate_by_match_day(_get_appearances(tables)).withColumnRenamed(
                "match_date", "day"
            ),
        ]
    )

    latest_transfer_date = F.max(F.when(F.isnotnull("club_id"), F.col("day")))
    player_window = Window.partitionBy("player_id")
    return (
        timeline.withColumn(
            "from_date", latest_transfer_date.over(player_window.orderBy("day"))
        )
        .filter(F.isnotnull("from_date"))
        .groupBy("player_id", "from_date")
        .agg(
            F.max("club_id").alias("club_id"),
            F.expr("coalesce(sum(matches), 0) AS match_count"),
            F.expr("coalesce(sum(minutes), 0) AS minutes_played"),
        )
        .withColumn(
            "to_date", F.lead("from_date").over(player_window.orderBy("from_date"))
        )
        .select(
            "player_id",
            "from_date",
            "to_date",
            "club_id",
            "match_count",
            "minutes_played",
        )
    )


def player_form(tables: Tables) -> DataFrame:
    """Compute the five-match rolling mean rating, rest days and trailing 28-day minutes for each appearance."""

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        rating = F.col("performance_rating").cast("double")
        return {
            "form_rating": F.avg(rating).over(
                window.rowsBetween(1 - FORM_MATCHES, Window.currentRow)
            ),
            "rest_days": F.datediff("match_date", F.lag("match_date").over(window)),
        }

    appearances = _get_appearances(tables)
    form = with_lookback_columns(
        appearances,
        ["player_id"],
        ["match_date", "match_id"],
        build_form_columns,
        depth=FORM_MATCHES - 1,
        sized_by=tables["match_performances"],
    )

    # The date range can contain any number of matches, so aggregate to one row per player and day first.
    workload_window = (
        Window.partitionBy("player_id")
        .orderBy(F.unix_date("match_date"))
        .rangeBetween(1 - WORKLOAD_DAYS, 0)
    )
    workload = _aggregate_by_match_day(appearances).withColumn(
        "minutes_28_days", F.sum("minutes").over(workload_window)
    )
    return form.join(workload, ["player_id", "match_date"]).select(
        "player_id",
        "match_id",
        "match_date",
        "form_rating",
        "rest_days",
        "minutes_28_days",
    )


def find_similar_players(tables: Tables, k: int) -> DataFrame:
    """Find each eligible player's k nearest neighbours by goals per 90, assists per 90 and share of match played."""
    eligible = _aggregate_season_totals(tables).filter(
        f"minutes_played >= {MIN_CAREER_MINUTES} AND appearances >= 1"
    )
    features = eligible.selectExpr(
        "player_id AS id",
        "90D * goals / minutes_played AS x",
        "90D * assists / minutes_played AS y",
        "minutes_played / appearances / 90 AS z",
    )
    return nearest_neighbours(features, k).toDF(
        "player_id", "neighbour_rank", "similar_player_id", "distance"
    )


def _aggregate_season_totals(tables: Tables) -> DataFrame:
    sum_exprs = (
        F.expr(f"coalesce(sum({column}), 0) AS {alias}")
        for alias, column in _CAREER_TOTAL_COLUMNS.items()
    )
    return (
        tables["season_performances"]
        .groupBy("player_id")
        .agg(F.count("*").alias("season_rows"), *sum_exprs)
    )


def _get_appearances(tables: Tables) -> DataFrame:
    return tables["match_performances"].join(
        tables["club_matches"].select("match_id", "match_date"), "match_id"
    )


def _aggregate_by_match_day(appearances: DataFrame) -> DataFrame:
    by_player_day = appearances.groupBy("player_id", "match_date")
    return by_player_day.agg(
        F.count("*").alias("matches"), F.expr("coalesce(sum(play_time), 0) AS minutes")
    )
