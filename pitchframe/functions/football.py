"""Column expressions for ages, match results and axis labels."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_sql(birth_date: str, as_of: str) -> str:
    """Build SQL for the number of full years between two date expressions, truncated toward zero.

    Dates are encoded as yyyymmdd integers, so a difference of 10000 is one full year.
    A 29 February birthday therefore falls on 1 March in non-leap years.
    """

    def to_yyyymmdd(expression: str) -> str:
        return f"(year({expression}) * 10000L + month({expression}) * 100 + day({expression}))"

    return f"CAST(({to_yyyymmdd(as_of)} - {to_yyyymmdd(birth_date)}) DIV 10000 AS INT)"


def age(dob_column: str = "dob", as_of: date | None = None) -> Column:
    """Compute the age in full years from ``dob_column`` to ``as_of``, which defaults to today."""
    return F.expr(
        age_sql(
            dob_column, f"DATE '{as_of.isoformat()}'" if as_of else "current_date()"
        )
    )


def match_results(unplayed: str | None = "Draw") -> dict[str, Column]:
    """Derive ``home_result`` and ``away_result`` from the scores.

    A match with a missing score defaults to a draw; pass ``unplayed=None`` to return null instead.
    """

    def derive_result(scored: Column, conceded: Column) -> Column:
        return (
            F.when(scored > conceded, "Win")
            .when(scored < conceded, "Loss")
            .when(scored == conceded, "Draw")
            .otherwise(unplayed)
        )

    home = F.col("home_score")
    away = F.col("away_score")
    return {
        "home_result": derive_result(home, away),
        "away_result": derive_result(away, home),
    }


def is_played_match() -> Column:
    """Check whether a match has both scores and two different teams."""
    has_scores = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    return has_scores & (F.col("home_team_id") != F.col("away_team_id"))


def explode_match_sides() -> Column:
    """Explode a match into one row per team, with ``club_id``, ``opponent_id``, ``scored`` and ``conceded``."""

    def build_side(side: str, opponent: str) -> Column:
        return F.struct(
            F.col(f"{side}_team_id").alias("club_id"),
            F.col(f"{opponent}_team_id").alias("opponent_id"),
            F.col(f"{side}_score").cast("bigint").alias("scored"),
            F.col(f"{opponent}_score").cast("bigint").alias("conceded"),
        )

    return F.inline(F.array(build_side("home", "away"), build_side("away", "home")))


def points() -> Column:
    """Compute league points for a row from ``explode_match_sides``: 3 for a win, 1 for a draw, otherwise 0."""
    goal_difference = F.col("scored") - F.col("conceded")
    return F.when(goal_difference > 0, 3).when(goal_difference == 0, 1).otherwise(0)


def format_axis_label(value: Column) -> Column:
    """Format a decimal as an axis label such as ``1.3M``, ``13K`` or ``13``, rounding half away from zero."""

    def format_rounded(amount: Column, scale: int) -> Column:
        return F.round(amount, scale).cast("string")

    return (
        F.when(
            value >= 1_000_000,
            F.concat(format_rounded(value / 1_000_000, 1), F.lit("M")),
        )
        .when(value >= 1_000, F.concat(format_rounded(value / 1_000, 0), F.lit("K")))
        .when(value >= 0, format_rounded(value, 0))
        .otherwise(F.concat(F.lit("-"), format_rounded(-value, 0)))
    )
