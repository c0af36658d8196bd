import itertools
import math
import statistics

import pytest
from pyspark.sql.functions import expr

from stablemate.operators import forecasts
from stablemate.plans.models import Models
from stablemate.queries import statistics as queries
from tests.support.compare import only, rows, run_reference_sql
from tests.support.feeds import finished

FIRST_HELD_OUT_SEASON = 2026


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_dir", "unruly_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def models(spark, large_dir):
    return (
        Models.over(spark, large_dir)
        .keep("stg_results")
        .keep("mart_qualifying_h2h", "mart_race_h2h")
    )


def test_approx_field_sizes_are_close_to_exact_counts(spark, data_dir):
    results = rows(
        run_reference_sql("stg_results", data_dir),
        "season",
        "driver_id",
        "constructor_id",
    )

    approx_rows = rows(queries.approx_field_sizes(spark, data_dir))

    assert [row[0] for row in approx_rows] == sorted({row[0] for row in results})
    for year, entry_count, *approx_counts in approx_rows:
        windows = [row for row in results if row[0] == year], [
            row for row in results if row[0] <= year
        ]
        exact_counts = [
            len({row[column_index] for row in window} - {None})
            for window in windows
            for column_index in (1, 2)
        ]
        assert entry_count == len(windows[0])
        assert approx_counts == pytest.approx(exact_counts, rel=0.02)


def test_winner_model_outperforms_grid_baseline_on_held_out_season(models):
    metrics = forecasts.race_winner(
        models.mart_qualifying_h2h, models.mart_race_h2h, FIRST_HELD_OUT_SEASON
    ).quality.toArrow()
    model = only(metrics, scorer="model")
    baseline = only(metrics, scorer="baseline")

    untied_races_df = models.mart_race_h2h.filter(
        f"season >= {FIRST_HELD_OUT_SEASON} AND driver_1_finish != driver_2_finish"
    )
    assert model["cases"] == baseline["cases"] == untied_races_df.count()
    assert model["mean_squared_error"] < baseline["mean_squared_error"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_retirement_model_matches_team_baseline_auc_and_is_calibrated(
    spark, data_root, scale
):
    metrics = (
        queries.forecast_quality(spark, str(data_root / scale))
        .filter("forecast = 'dnf_risk'")
        .toArrow()
    )
    model = only(metrics, scorer="model")
    baseline = only(metrics, scorer="baseline")

    assert model["auc"] > baseline["auc"] - 0.01
    assert model["mean_probability"] == pytest.approx(model["observed_share"], abs=0.02)


def test_predictions_have_no_leakage_from_current_or_future_outcomes(models):
    def override_future_outcomes(df, **overrides):
        future_predicate = f"season = {FIRST_HELD_OUT_SEASON} AND round >= 3"
        return df.withColumns(
            {
                name: expr(f"if({future_predicate}, {value}, {name})")
                for name, value in overrides.items()
            }
        )

    def predict_winners(races_df):
        predictions_df = forecasts.race_winner(
            models.mart_qualifying_h2h, races_df, FIRST_HELD_OUT_SEASON
        ).odds
        return rows(predictions_df.filter("round <= 3").drop("d1_won"))

    def predict_retirements(results_df):
        predictions_df = forecasts.retirement_risk(
            results_df, models.dim_dnf_status, FIRST_HELD_OUT_SEASON
        ).odds
        return rows(predictions_df.filter("round <= 3").drop("retired"))

    swapped_finishes = {
        "driver_1_finish": "driver_2_finish",
        "driver_2_finish": "driver_1_finish",
    }
    swapped_races_df = override_future_outcomes(
        models.mart_race_h2h, **swapped_finishes
    )
    assert predict_winners(swapped_races_df) == predict_winners(models.mart_race_h2h)
    assert predict_retirements(
        override_future_outcomes(models.stg_results, status="NULL")
    ) == predict_retirements(models.stg_results)


def test_probabilities_default_to_half_without_training_data(season):
    winner_forecast = forecasts.race_winner(
        season.mart_qualifying_h2h, season.mart_race_h2h, FIRST_HELD_OUT_SEASON
    )
    retirement_forecast = forecasts.retirement_risk(
        season.stg_results, season.dim_dnf_status, FIRST_HELD_OUT_SEASON
    )

    assert rows(winner_forecast.odds, "round", "d1_won", "p_d1_wins") == [
        (1, True, 0.5),
        (2, False, 0.5),
        (3, True, 0.5),
    ]
    assert (
        rows(retirement_forecast.odds, "retired", "p_retire")
        == [(False, 0.5)] * 4 + [(True, 0.5)] * 2
    )


def test_single_class_training_data_predicts_smoothed_base_rate(
    spark, tables, tmp_path
):
    for season, round_number in ((2025, 1), (2025, 2), (2026, 1)):
        tables.load(
            "results",
            round_number,
            [finished("a_zed", position=1), finished("b_ann", position=2)],
            season=season,
        )

    predictions_df = queries.race_winner_model(spark, tables.write(tmp_path))

    assert only(predictions_df)["p_d1_wins"] == pytest.approx(0.75)
    held_out_metrics = predictions_df.schema["p_d1_wins"].metadata["held_out_quality"]
    assert held_out_metrics["model"]["mean_squared_error"] == pytest.approx(0.0625)


def test_quality_metrics_match_their_definitions(spark):
    samples = [
        (0.1, False),
        (0.4, True),
        (0.4, False),
        (0.4, False),
        (0.7, False),
        (0.7 + 1e-12, True),
    ]
    scored_df = spark.createDataFrame(
        [("model", *sample) for sample in samples],
        "scorer STRING, p DOUBLE, happened BOOLEAN",
    )
    score_pairs = [
        (pos_score, neg_score)
        for (pos_score, left_label), (neg_score, right_label) in itertools.product(
            samples, samples
        )
        if left_label and not right_label
    ]

    metrics = only(forecasts.quality(scored_df))

    assert metrics["auc"] == statistics.mean(
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score, neg_score in score_pairs
    )
    assert metrics["mean_squared_error"] == pytest.approx(
        statistics.mean((p - label) ** 2 for p, label in samples)
    )
