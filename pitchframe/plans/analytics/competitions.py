"""League standings, club ratings and competition player counts. Outcomes come from scores, not stored results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.football import explode_match_sides, points, is_played_match
from pitchframe.functions.text import collate_name
from pitchframe.operators.iteration import iterate_with_checkpoints
from pitchframe.operators.joins import lookup_join
from pitchframe.operators.ordered import with_running_totals
from pitchframe.plans.analytics.transfer_market import filter_by_existing_clubs
from pitchframe.plans.reports.league_reports import with_club_name
from pitchframe.schema import Tables
from pitchframe.sources.scratch import materialize

# 2 ** 14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def unpivot_league_matches(matches: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot played league matches to one row per club and match, retaining any ``extra_cols``."""
    played_matches = matches.filter(is_played_match() & F.isnotnull("league_id"))
    return played_matches.select(
        "league_id", "match_date", *extra_cols, explode_match_sides()
    )


def league_standings(tables: Tables) -> DataFrame:
    """Compute standings per league season, ranked by points, goal difference and goals. Full ties share a rank."""
    club_stats = unpivot_league_matches(tables["club_matches"]).groupBy(
        "league_id", "club_id"
    )
    club_stats = club_stats.agg(
        F.count("*").alias("played"),
        F.expr("count_if(scored > conceded) AS won"),
        F.expr("count_if(scored = conceded) AS drawn"),
        F.expr("count_if(scored < conceded) AS lost"),
        F.sum("scored").alias("goals_for"),
        F.sum("conceded").alias("goals_against"),
        F.sum(points()).alias("points"),
    )
    stat_cols = club_stats.columns[2:]
    sort_key = F.expr("struct(-points, goals_against - goals_for, -goals_for)")
    club_stats = materialize(club_stats.withColumn("merit", sort_key))

    # Collapse tied clubs into one row before ranking, which avoids a large sort even when most clubs are tied.
    tie_groups = club_stats.groupBy("league_id", "merit").agg(
        F.count("*").alias("tied")
    )
    tie_groups = with_running_totals(
        tie_groups, ["league_id"], ["merit"], not_behind=F.col("tied")
    )
    ranked = with_club_name(club_stats.join(tie_groups, ["league_id", "merit"]), tables)
    return ranked.selectExpr(
        "league_id",
        "club_id",
        "club_name",
        *stat_cols,
        "int(not_behind - tied + 1) AS table_rank"
    )


def club_strength_ratings(tables: Tables, iterations: int) -> DataFrame:
    """Fit Bradley-Terry ratings, where a club of strength a beats one of strength b with probability a / (a + b).

    A draw counts as half a win. As a prior, each club gets one win and one loss against strength 1, which keeps
    unbeaten clubs' ratings finite and leaves clubs without matches at 1. Uses Hunter's MM algorithm.
    """
    matches = filter_by_existing_clubs(
        tables,
        tables["club_matches"].filter(is_played_match()),
        "home_team_id",
        "away_team_id",
    )
    pairings = matches.select(explode_match_sides()).groupBy("club_id", "opponent_id")
    pairings = materialize(
        pairings.agg(
            F.count("*").alias("played"),
            F.expr("sum(signum(scored - conceded) + 1) / 2 AS wins"),
        )
    )

    def update_ratings(ratings: DataFrame) -> DataFrame:
        rated_pairings = lookup_join(
            pairings, ["opponent_id"], ratings, ["club_id"], other="strength"
        )
        rated_pairings = lookup_join(
            rated_pairings, ["club_id"], ratings, ["club_id"], own="strength"
        )
        strength = F.expr(
            "(sum(wins) + 1) / (2 / (max(own) + 1) + sum(played / (own + other))) AS strength"
        )
        return rated_pairings.groupBy("club_id").agg(matches_played, strength)

    matches_played = F.sum("played").alias("played")
    initial_ratings = pairings.groupBy("club_id").agg(
        matches_played, F.lit(1.0).alias("strength")
    )
    ratings = iterate_with_checkpoints(
        materialize(initial_ratings), update_ratings, iterations
    )
    clubs = tables["clubs"].select("club_id").join(ratings, "club_id", "left")
    return clubs.fillna({"played": 0, "strength": 1.0})


def estimate_competition_player_counts(tables: Tables) -> DataFrame:
    """Estimate the distinct player count per competition (all leagues that share a name).

    HyperLogLog sketches are built per league first, so only sketches are joined to league names and merged.
    """
    sketches = tables["season_performances"].groupBy("league_id")
    sketches = sketches.agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("player_id", HLL_LG_CONFIG_K).alias("players"),
    )
    return (
        tables["leagues"]
        .join(sketches, "league_id", "left")
        .groupBy(collate_name("league_name").alias("competition"))
        .agg(
            F.min("league_id").alias("competition_id"),
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("players")).alias("player_estimate"),
        )
        .filter("row_count > 0")
        .drop("competition")
    )
