"""Rankings of leagues and players.

Fact rows are counted by id before joining to the dimension table, which keeps entities with the same name
separate and shuffles only one row per id from each task. Ties go to the lower id; ids with no facts are omitted.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.operators.joins import is_in_ids
from pitchframe.operators.ordered import crowded_ids
from pitchframe.plans.reports.league_reports import with_club_name
from pitchframe.schema import STORED_LAYOUTS, Tables
from pitchframe.session import get_max_group_rows

RANKING_BUCKETS = 256
GROUPS_PER_TASK = 5


def league_player_counts(tables: Tables, limit: int) -> DataFrame:
    """Return the top league seasons by number of players with season statistics.

    A player has at most one row per league, so a distinct count is unnecessary.
    """
    ranked = _rank_by_row_count(
        tables, "leagues", "season_performances", "player_count"
    )
    return ranked.limit(limit).select("league_name", "season_name", "player_count")


def league_match_counts(tables: Tables) -> DataFrame:
    """Rank all league seasons that have matches by descending match count, including unplayed matches."""
    ranked = _rank_by_row_count(tables, "leagues", "club_matches", "match_count")
    return ranked.select("league_name", "season_name", "match_count")


def players_by_valuation_count(tables: Tables, limit: int) -> DataFrame:
    """Return the names of the players with the most valuations."""
    ranked = _rank_by_row_count(tables, "players", "market_values", "valuation_count")
    return ranked.limit(limit).select("first_name", "last_name")


def players_by_transfer_count(tables: Tables, limit: int) -> DataFrame:
    """Return the players with the most transfers."""
    ranked = _rank_by_row_count(tables, "players", "transfers", "transfer_count")
    return ranked.limit(limit).select("first_name", "last_name", "transfer_count")


def top_scorers_all_leagues(tables: Tables, limit: int) -> DataFrame:
    """Return the top scorers of every stored league season, ranked from 1.

    The partition count scales with the row count to keep each task's sort bounded. Skewed leagues are salted and
    first reduced to the top ``limit`` rows per bucket, so they are never shuffled whole into a single partition.
    """
    season_stats = tables["season_performances"]
    spark = season_stats.sparkSession
    max_group_rows = get_max_group_rows(spark)
    num_partitions = math.ceil(
        max(season_stats.count(), tables["players"].count())
        / (GROUPS_PER_TASK * max_group_rows)
    )

    def repartition_if_large(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.repartition(
                max(num_partitions, spark.sparkContext.defaultParallelism), *keys
            )
            if num_partitions > 1
            else df
        )

    def get_top_n_per_group(df: DataFrame, *keys: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("goal_count"), "player_id")
        )
        return (
            repartition_if_large(df, *keys)
            .withColumn("scorer_rank", rank)
            .filter(F.col("scorer_rank") <= limit)
        )

    scorers = repartition_if_large(season_stats, "player_id").join(
        repartition_if_large(tables["players"], "player_id"), "player_id"
    )
    if num_partitions > 1 and (
        skewed_league_ids := crowded_ids(season_stats, "league_id", max_group_rows)
    ):
        is_skewed = is_in_ids("league_id", skewed_league_ids)
        salt = F.pmod(
            F.xxhash64("player_id"), F.lit(max(num_partitions, RANKING_BUCKETS))
        )
        top_per_bucket = get_top_n_per_group(
            scorers.filter(is_skewed).withColumn("heat", salt), "league_id", "heat"
        )
        scorers = scorers.filter(~is_skewed).union(
            top_per_bucket.select(*scorers.columns)
        )
    top_per_league = get_top_n_per_group(scorers, "league_id").join(
        tables["leagues"].select("league_id"), "league_id"
    )
    return with_club_name(top_per_league, tables).select(
        "league_id",
        "scorer_rank",
        "player_id",
        "first_name",
        "last_name",
        "club_name",
        "goal_count",
        "assist_count",
        "appearance_count",
    )


def _rank_by_row_count(
    tables: Tables, dimension_table: str, fact_table: str, count_column: str
) -> DataFrame:
    (join_key,) = STORED_LAYOUTS[dimension_table].key
    counts = tables[fact_table].groupBy(join_key).agg(F.count("*").alias(count_column))
    return counts.join(tables[dimension_table], join_key).orderBy(
        F.desc(count_column), join_key
    )
