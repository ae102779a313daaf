"""Compare approximate aggregations and forecasts against ground truth."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchframe import Database
from pitchframe.plans.analytics import careers, competitions, forecasts, jobs
from tests.support import make_tables, collect_rows, run_sql, collect_column

NEW_YEAR = date(2025, 1, 1)
SEASON_START = date(2025, 7, 1)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def test_approx_distinct_player_counts_are_within_tolerance(spark, folder):
    _, expected = run_sql(
        folder,
        """SELECT min(league_id), count(player_id) AS n, count(DISTINCT player_id)
           FROM leagues LEFT JOIN season_performances USING (league_id)
           GROUP BY lower(strip_accents(league_name)) HAVING n > 0 ORDER BY 1""",
    )
    for approx, exact in zip(
        sorted(collect_rows(jobs.approx_competition_players(spark, folder))),
        expected,
        strict=True,
    ):
        assert approx == (*exact[:2], pytest.approx(exact[2], rel=0.03))


def test_competition_id_is_min_league_id_including_empty_leagues(spark):
    tables = make_tables(
        spark,
        leagues=[(0, "Cüp", "1"), (1, "CUP", "2"), (2, "cup", "3"), (3, "Cup ", "1")],
        season_performances=[(7, 1), (7, 2), (8, 2), (8, 99)],
    )
    assert collect_rows(competitions.estimate_competition_player_counts(tables)) == [
        (0, 3, 2)
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, data_root):
    folder = str(data_root / "sf0.1")
    _, expected = run_sql(
        folder,
        """SELECT year(market_value_date), coalesce(position_category, 'unknown'), list_sort(list(market_value))
           FROM market_values JOIN players USING (player_id) GROUP BY ALL ORDER BY ALL""",
    )
    for row, (*group, values) in zip(
        sorted(collect_rows(jobs.approx_value_quantiles(spark, folder))),
        expected,
        strict=True,
    ):
        n = len(values)
        assert row[:3] == (*group, n)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in [
                v
                for rank, v in enumerate(values, 1)
                if abs(rank - quantile * n) <= 0.002 * n + 1
            ]


def test_similarity_search_excludes_players_below_activity_thresholds(spark):
    seasons = [(0, 0, 5, 5, None, 450), (0, 1, 5, 5, 0, 450), (1, 0, 10, 0, 0, 900)]
    seasons += [(2, 0, 9, 9, 0, 899), (3, 0, 0, 1, 1, 900)]
    result = careers.find_similar_players(
        make_tables(spark, season_performances=seasons), 5
    )
    assert sorted(collect_rows(result)) == [(0, 1, 1, 1.0), (1, 1, 0, 1.0)]


def test_value_forecasts_beat_median_baseline_without_data_leakage(spark, folder):
    tables = dict(Database.open(spark, folder))
    forecast = sorted(collect_rows(forecasts.forecast_market_values(tables, NEW_YEAR)))
    _, [(median, holdout_count)] = run_sql(
        folder,
        f"""SELECT median(market_value::DOUBLE) FILTER (market_value_date < '{NEW_YEAR}'),
                   count(*) FILTER (market_value_date >= '{NEW_YEAR}')
            FROM market_values JOIN players USING (player_id) WHERE market_value > 0""",
    )
    actual, predicted = np.log(np.array([row[2:] for row in forecast], dtype=float)).T
    assert len(forecast) == holdout_count
    assert (
        np.abs(predicted - actual).mean()
        < 0.45 * np.abs(np.log(median) - actual).mean()
    )

    perturbed_value = F.expr(
        f"market_value * if(market_value_date >= '{NEW_YEAR}', 50, 1)"
    )
    tables["market_values"] = (
        tables["market_values"]
        .withColumn("market_value", perturbed_value)
        .repartition(5)
    )
    perturbed_forecast = sorted(
        collect_rows(forecasts.forecast_market_values(tables, NEW_YEAR))
    )
    assert [row[3] for row in perturbed_forecast] == [row[3] for row in forecast]


def test_value_forecasts_are_unchanged_when_long_histories_are_split(
    spark, data_root, request
):
    def run_forecast() -> list[tuple]:
        return sorted(
            collect_rows(jobs.market_value_model(spark, str(data_root / "sf0.001")))
        )

    unsplit_forecast = run_forecast()
    request.getfixturevalue("tiny_groups")
    assert run_forecast() == unsplit_forecast


@pytest.mark.parametrize(
    "earlier_values", [[], ["2"], ["2", "2", "2"], ["0.01", "9999999999999", "-1"]]
)
def test_value_forecasts_handle_minimal_training_data(spark, earlier_values):
    train_rows = [
        (0, NEW_YEAR - timedelta(400 * (n + 1)), Decimal(value))
        for n, value in enumerate(earlier_values)
    ]
    tables = make_tables(
        spark,
        players=[(0, "Ana", "Oak", date(2090, 1, 1)), (1, "Bo", "Elm")],
        market_values=[
            *train_rows,
            (0, date.max, Decimal(1)),
            (1, NEW_YEAR, Decimal(1)),
            (1, date.max, Decimal(0)),
        ],
    )
    predicted = collect_column(
        forecasts.forecast_market_values(tables, NEW_YEAR), "predicted_value"
    )
    assert len(predicted) == 2 and all(0 < value < np.inf for value in predicted)


def test_match_forecasts_beat_class_prior_baseline_without_data_leakage(spark, folder):
    tables = dict(Database.open(spark, folder))
    forecast = sorted(
        collect_rows(forecasts.forecast_match_outcomes(tables, SEASON_START))
    )
    _, [class_priors] = run_sql(
        folder,
        f"""SELECT avg((home_score > away_score)::INT), avg((home_score = away_score)::INT),
                   avg((home_score < away_score)::INT)
            FROM club_matches WHERE match_date < '{SEASON_START}'""",
    )
    labeled_rows = [
        (forecasts.OUTCOMES.index(outcome), probs)
        for _, outcome, *probs in forecast
        if outcome
    ]
    log_loss = -np.mean([np.log(probs[label]) for label, probs in labeled_rows])
    assert log_loss < 0.95 * -np.mean(
        [np.log(class_priors[label]) for label, _ in labeled_rows]
    )

    perturbed_score = F.expr(f"if(match_date >= '{SEASON_START}', 9, home_score)")
    tables["club_matches"] = (
        tables["club_matches"].withColumn("home_score", perturbed_score).repartition(5)
    )
    perturbed_forecast = sorted(
        collect_rows(forecasts.forecast_match_outcomes(tables, SEASON_START))
    )
    assert [row[2:] for row in perturbed_forecast] == [row[2:] for row in forecast]


@pytest.mark.parametrize(
    "earlier", [[], [(0, None, 1, 2, NEW_YEAR, 2**31 - 1, -(2**31))]]
)
def test_match_forecasts_handle_minimal_training_data(spark, earlier):
    holdout_rows = [
        (1, None, 1, 2, SEASON_START, 0, 1),
        (2, None, 8, 8, SEASON_START, 1, None),
    ]
    tables = make_tables(spark, club_matches=earlier + holdout_rows)
    forecast = sorted(
        collect_rows(forecasts.forecast_match_outcomes(tables, SEASON_START))
    )
    assert [row[:2] for row in forecast] == [(1, "away"), (2, None)]
    assert all(
        min(row[2:]) > 0 and sum(row[2:]) == pytest.approx(1) for row in forecast
    )
