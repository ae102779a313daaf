"""Forecasting models trained on data before a cutoff date and applied to data on or after it.

Fitted coefficients are rounded and applied as column expressions. Rounding removes the floating-point
noise caused by summation order in distributed aggregations, so forecasts are deterministic.
"""

import math
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from pitchframe.functions.football import explode_match_sides
from pitchframe.operators.joins import lookup_join, lookup_aggregates
from pitchframe.operators.ordered import with_lookback_columns, with_previous_value
from pitchframe.schema import Tables
from pitchframe.sources.scratch import materialize

COEFFICIENT_DECIMALS = 6
RIDGE_REG_PARAM = 1e-3

PEAK_AGE, YOUNGEST, OLDEST = 26, 16, 42
MAX_GAP_YEARS = 5
MAX_LOG_CHANGE = 2.0
LOG_VALUE_RANGE = (math.log(0.01), math.log(1e13))

OUTCOMES = ("home", "draw", "away")
MAX_GOAL_MARGIN = 4
PRIOR_MATCHES = 8

# Players with valuation history are predicted from their previous level plus an age-dependent drift.
# Cold-start players use only age and position. ``age`` is in years, centred on PEAK_AGE.
_VALUE_FEATURES = {
    "known": "if(level IS NULL, 0, 1)",
    "known_level": "coalesce(level, 0)",
    "known_age": "if(level IS NULL, 0, age)",
    "drift": "coalesce(gap, 0)",
    "drift_by_age": "coalesce(gap * age, 0)",
    "known_position": "if(level IS NULL, 0, position_level)",
    "new_position": "if(level IS NULL, position_level, 0)",
    "new_age": "if(level IS NULL, age, 0)",
    "new_age_squared": "if(level IS NULL, age * age, 0)",
}


def forecast_market_values(tables: Tables, cutoff: date) -> DataFrame:
    """Return a ``predicted_value`` for each positive valuation of an existing player on or after the cutoff.

    Fits a linear regression on log market value. Training examples use forecast origins at yearly
    intervals before the cutoff, so the training and prediction horizons are comparable.
    """
    examples = materialize(_build_valuation_examples(tables, cutoff))
    training_df = examples.filter(F.isnotnull("label"))
    mean_level = F.round(F.avg("label"), COEFFICIENT_DECIMALS)
    examples = (
        lookup_aggregates(
            examples, training_df, ["position_category"], position_level=mean_level
        )
        .withColumn(
            "position_level",
            F.coalesce("position_level", training_df.agg(mean_level).scalar()),
        )
        .withColumns(
            {
                name: F.expr(feature).cast("double")
                for name, feature in _VALUE_FEATURES.items()
            }
        )
    )

    log_value = F.lit(0.0)
    if not training_df.isEmpty():
        regression = LinearRegression(solver="normal", regParam=RIDGE_REG_PARAM)
        model = regression.fit(
            _assemble_features(examples.filter(F.isnotnull("label")), _VALUE_FEATURES)
        )
        log_value = _build_linear_predictor(
            model.intercept, model.coefficients, _VALUE_FEATURES
        )
    predicted = F.exp(_clamp(log_value, *LOG_VALUE_RANGE)).alias("predicted_value")
    return examples.filter(F.isnull("label")).select(
        "player_id", "market_value_date", "market_value", predicted
    )


def forecast_match_outcomes(tables: Tables, cutoff: date) -> DataFrame:
    """Predict home win, draw and away win probabilities for each match on or after the cutoff.

    A club's rating is its mean goal margin, shrunk toward 0 for small samples. A multinomial logistic
    regression maps ``edge`` (home rating minus away rating) to probabilities.
    """
    goal_difference = F.col("home_score").cast("bigint") - F.col("away_score")
    label = (
        F.when(goal_difference > 0, 0)
        .when(goal_difference == 0, 1)
        .when(goal_difference < 0, 2)
    )
    matches = tables["club_matches"].withColumn("label", label)
    played_matches = matches.filter(
        (F.col("match_date") < cutoff) & F.isnotnull("label")
    )

    margin = _clamp(
        F.col("scored") - F.col("conceded"), -MAX_GOAL_MARGIN, MAX_GOAL_MARGIN
    )
    stats_struct = F.struct(
        F.sum(margin).alias("margin"), F.count("*").alias("played")
    ).alias("record")
    club_stats = materialize(
        played_matches.select(explode_match_sides())
        .groupBy("club_id")
        .agg(stats_struct)
    )

    def with_rating_difference(
        df: DataFrame, excluded_margin: Column | int, excluded_count: int
    ) -> DataFrame:
        for side, sign in (("home", 1), ("away", -1)):
            df = lookup_join(
                df, [f"{side}_team_id"], club_stats, ["club_id"], record="record"
            )
            total_margin = F.col("record.margin") - sign * excluded_margin
            rating = total_margin / (
                F.col("record.played") - excluded_count + PRIOR_MATCHES
            )
            df = df.withColumn(side, F.coalesce(rating, F.lit(0.0))).drop("record")
        return df.withColumn("edge", F.col("home") - F.col("away"))

    # Exclude each training match from its own clubs' ratings (leave-one-out) to avoid target leakage.
    training_df = with_rating_difference(
        played_matches, _clamp(goal_difference, -MAX_GOAL_MARGIN, MAX_GOAL_MARGIN), 1
    )
    odds = _fit_outcome_odds(training_df)
    return with_rating_difference(
        matches.filter(F.col("match_date") >= cutoff), 0, 0
    ).select(
        "match_id",
        F.get(F.lit(list(OUTCOMES)), "label").alias("outcome"),
        *(
            (outcome_odds / sum(odds)).alias(f"p_{outcome}")
            for outcome, outcome_odds in zip(OUTCOMES, odds)
        ),
    )


def _build_valuation_examples(tables: Tables, cutoff: date) -> DataFrame:
    """Build one example per valuation, using the player's history as of the start of its forecast year.

    ``label`` is null on or after the cutoff. ``level`` is the median of the last three log values, because
    values are occasionally entered in the wrong unit.
    """
    value_date = F.col("market_value_date")
    players = tables["players"].select("player_id", "dob", "position_category")
    valuations = (
        tables["market_values"].filter("market_value > 0").join(players, "player_id")
    )
    valuations = valuations.withColumns(
        {
            "log_value": F.when(value_date < cutoff, F.log("market_value")),
            "year": F.least(
                F.floor(F.datediff(value_date, F.lit(cutoff)) / 365), F.lit(0)
            ),
        }
    )

    def build_year_start_columns(window: WindowSpec) -> dict[str, Column]:
        last_three = F.sort_array(
            F.array_compact(
                F.array(*(F.lag("log_value", n).over(window) for n in (1, 2, 3)))
            )
        )
        median = F.get(last_three, ((F.size(last_three) - 1) / 2).cast("int"))
        baseline = F.struct(
            F.lag(value_date).over(window).alias("day"), median.alias("level")
        )
        return {
            "standing": F.when(F.lag("year").over(window) < F.col("year"), baseline)
        }

    window_keys = (["player_id"], ["market_value_date"])
    sized_by = tables["market_values"]
    valuations = with_lookback_columns(
        valuations, *window_keys, build_year_start_columns, depth=3, sized_by=sized_by
    )
    valuations = with_previous_value(
        valuations, *window_keys, "known", F.col("standing"), sized_by
    )
    valuations = valuations.withColumn("known", F.coalesce("standing", "known"))

    level = F.col("known.level")
    log_value = F.col("log_value")
    age = _clamp(F.datediff(value_date, "dob") / 365.25, YOUNGEST, OLDEST) - PEAK_AGE
    log_change = _clamp(log_value - level, -MAX_LOG_CHANGE, MAX_LOG_CHANGE)
    return valuations.select(
        "player_id",
        value_date,
        "market_value",
        "position_category",
        level,
        F.coalesce(age, F.lit(0.0)).alias("age"),
        _clamp(F.datediff(value_date, "known.day") / 365.25, 0, MAX_GAP_YEARS).alias(
            "gap"
        ),
        F.coalesce(level + log_change, log_value).alias("label"),
    )


def _fit_outcome_odds(training_df: DataFrame) -> list[Column]:
    """Fit the outcome model and return each outcome's unnormalised odds as an expression of ``edge``.

    Matches are aggregated by edge rounded to two decimals, so the optimiser scans a few thousand rows at most.
    One pseudo-observation per outcome on each side of 0 gives unseen outcomes a non-zero probability.
    """
    prior_df = training_df.sparkSession.range(0, 2 * len(OUTCOMES), numPartitions=1)
    prior_df = prior_df.selectExpr(
        "double(id % 2 * 2 - 1) AS edge", "int(id DIV 2) AS label"
    )
    grouped = (
        training_df.select(F.round("edge", 2).alias("edge"), "label")
        .union(prior_df)
        .groupBy("edge", "label")
    )
    regression = LogisticRegression(
        family="multinomial", weightCol="count", regParam=RIDGE_REG_PARAM, tol=1e-10
    )
    model = regression.fit(
        _assemble_features(
            materialize(grouped.count().orderBy("edge", "label")), ["edge"]
        )
    )
    return [
        F.exp(_build_linear_predictor(intercept, coefficients, ["edge"]))
        for intercept, coefficients in zip(
            model.interceptVector.toArray(), model.coefficientMatrix.toArray()
        )
    ]


def _assemble_features(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def _build_linear_predictor(
    intercept: float, coefficients: Sequence[float], columns: Iterable[str]
) -> Column:
    def round_lit(value: float) -> Column:
        return F.lit(round(float(value), COEFFICIENT_DECIMALS))

    return sum(
        (
            round_lit(weight) * F.col(name)
            for weight, name in zip(coefficients, columns)
        ),
        round_lit(intercept),
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
