"""Entry points for read-only analytics jobs on the database in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchframe.plans.analytics import (
    careers,
    competitions,
    forecasts,
    transfer_market,
    valuations,
)
from pitchframe.sources.database import Database

SEASON_START = date(2025, 7, 1)


def market_value_series(
    spark: SparkSession, data_dir: str, player_id: int | None = None
) -> DataFrame:
    """Return valuation chart points normalised to [0, 1] for one player or all players."""
    return valuations.market_value_series(Database.open(spark, data_dir), player_id)


def market_value_scale(
    spark: SparkSession, data_dir: str, player_id: int | None = None
) -> DataFrame:
    """Compute the y-axis ticks and labels for the valuation charts."""
    return valuations.compute_market_value_scale(
        Database.open(spark, data_dir), player_id
    )


def club_squad_values(
    spark: SparkSession, data_dir: str, as_of: date = SEASON_START
) -> DataFrame:
    """Return the total value and most valuable player of each club's current squad, valued as of a date."""
    return valuations.club_squad_values(Database.open(spark, data_dir), as_of)


def transfer_fee_vs_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transfer fee with the player's market value as of the transfer date."""
    return valuations.transfer_fee_vs_value(Database.open(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market value quantiles by year and position category."""
    return valuations.estimate_value_quantiles(Database.open(spark, data_dir))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings for each league season."""
    return competitions.league_standings(Database.open(spark, data_dir))


def club_strength_ratings(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute opponent-adjusted club ratings that are comparable across leagues."""
    return competitions.club_strength_ratings(
        Database.open(spark, data_dir), iterations
    )


def approx_competition_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players who have appeared in each competition."""
    return competitions.estimate_competition_player_counts(
        Database.open(spark, data_dir)
    )


def club_transfer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's fees paid and received by year, with a running balance."""
    return transfer_market.club_transfer_balance(Database.open(spark, data_dir))


def club_transfer_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each club's PageRank in the transfer graph."""
    return transfer_market.compute_club_pagerank(
        Database.open(spark, data_dir), iterations
    )


def club_trading_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clubs by connected component of the transfer graph."""
    return transfer_market.find_club_trading_groups(Database.open(spark, data_dir))


def player_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate seasons, ratings, valuations and transfers into one row per player."""
    return careers.player_career_totals(Database.open(spark, data_dir))


def player_club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each player's spells at clubs, with the matches and minutes in each."""
    return careers.player_club_spells(Database.open(spark, data_dir))


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating, rest and workload metrics per player and match."""
    return careers.player_form(Database.open(spark, data_dir))


def similar_players(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each established player's nearest neighbours by performance statistics."""
    return careers.find_similar_players(Database.open(spark, data_dir), count)


def market_value_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Forecast valuations on or after the cutoff, training only on earlier valuations."""
    return forecasts.forecast_market_values(Database.open(spark, data_dir), cutoff)


def match_outcome_model(
    spark: SparkSession, data_dir: str, cutoff: date = SEASON_START
) -> DataFrame:
    """Predict outcome probabilities for matches on or after the cutoff, training only on earlier scores."""
    return forecasts.forecast_match_outcomes(Database.open(spark, data_dir), cutoff)
