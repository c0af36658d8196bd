"""Current-season forecasts from logistic regression models trained on completed seasons.

To avoid data leakage, features use only information available before the race starts: its qualifying
results, its starting grid and earlier races in the same series.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stablemate.joins import join_null_safe
from stablemate.keys import (
    DRIVER_ID_COLUMNS,
    RACE,
    SERIES_KEY,
    DRIVER_RACE_KEY,
    TEAM_RACE_KEY,
)
from stablemate.operators.dimensions import FINISHED, with_dnf_category
from stablemate.operators.relational import aggregate, over, add_running_total
from stablemate.operators.teammates import unpivot_drivers
from stablemate.session import run_concurrently
from stablemate.sources.scratch import materialize

# Each model uses the log-odds of a simple baseline as an offset. A prior shrinks the coefficients towards zero when
# there are few samples. The prior precision is selected by validation on the last completed season.
BASELINE_LOG_ODDS = "ln(baseline / (1 - baseline))"
PRIOR_PRECISIONS = (1000, 100, 10)

# Round the weights so that predictions do not depend on the order in which tasks sum gradients.
WEIGHT_PLACES = 6

# Window ordering and frame covering all races before the current row's race.
PRIOR_RACES_WINDOW = (
    "season * 4294967296 + round RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


class Forecast(NamedTuple):
    """Predicted probabilities for the holdout set, with evaluation metrics for the model and a simple baseline."""

    odds: DataFrame
    quality: DataFrame


def race_winner(
    qualifying_h2h: DataFrame, race_h2h: DataFrame, first_holdout_season: int
) -> Forecast:
    """Predict the probability that driver 1 finishes ahead from grid positions, qualifying gap and driver form.

    Every feature changes sign when the drivers are swapped, so the order of their ids has no effect.
    The baseline assigns 60 percent to the driver with the lower grid number.
    """
    key_columns = [*RACE, "constructor_id", *DRIVER_ID_COLUMNS]
    labelled_pairs = race_h2h.filter("driver_1_finish != driver_2_finish").selectExpr(
        "*", "driver_1_finish < driver_2_finish AS d1_won"
    )
    pair_columns = [*key_columns, "d1_won", "driver_1_grid", "driver_2_grid"]
    driver_results = unpivot_drivers(
        labelled_pairs,
        pair_columns,
        driver_id="driver_{n}_id",
        won="driver_{n}_finish < driver_{other}_finish",
    )
    window = over([*SERIES_KEY, "driver_id"], PRIOR_RACES_WINDOW)
    driver_form = aggregate(
        driver_results.selectExpr(
            "*",
            f"ln((count_if(won) {window} + 3) / (count_if(NOT won) {window} + 3)) AS record",
        ),
        pair_columns,
        "sum(if(driver_order = 1, record, -record)) AS form_lead",
    )
    mean_time = "driver_1_time_ms / 2 + driver_2_time_ms / 2"
    time_gaps = qualifying_h2h.selectExpr(
        *RACE,
        *DRIVER_ID_COLUMNS,
        f"100 * try_divide(gap_ms, {mean_time}) AS gap_percent",
    )
    both_on_grid = "driver_1_grid > 0 AND driver_2_grid > 0"
    # The lead features saturate at about eight grid positions and half a percent of lap time.
    features = {
        "starts_ahead": f"if({both_on_grid}, sign(driver_2_grid - driver_1_grid), 0)",
        "grid_lead": f"if({both_on_grid}, tanh((driver_2_grid - driver_1_grid) / 8), 0)",
        "pit_lane_lead": "int(driver_2_grid <=> 0) - int(driver_1_grid <=> 0)",
        "time_lead": "coalesce(tanh(-2 * gap_percent), 0)",
        "form_lead": "form_lead",
    }
    samples = driver_form.join(
        time_gaps, [*RACE, *DRIVER_ID_COLUMNS], "left"
    ).selectExpr(
        *key_columns,
        "d1_won",
        "0.5D + coalesce(sign(driver_2_grid - driver_1_grid), 0) / 10 AS baseline",
        *(f"double({expr}) AS {name}" for name, expr in features.items()),
    )
    return _build_forecast(
        samples,
        key_columns,
        list(features),
        "d1_won",
        "p_d1_wins",
        first_holdout_season,
        intercept=False,
    )


def retirement_risk(
    results: DataFrame, statuses: DataFrame, first_holdout_season: int
) -> Forecast:
    """Predict the probability that a car does not finish from its team's and driver's historical retirement rates.

    Both rates are smoothed with a prior of one retirement in ten starts. The baseline uses only the team's rate.
    """
    key_columns = [*DRIVER_RACE_KEY, "constructor_id"]
    valid_results = with_dnf_category(results.filter("driver_id IS NOT NULL"), statuses)
    starts = valid_results.selectExpr(
        *key_columns, f"dnf_category != '{FINISHED}' AS retired"
    )

    def build_rate_expr(id_column: str, retirements_expr: str, starts_expr: str) -> str:
        window = over([*SERIES_KEY, id_column], PRIOR_RACES_WINDOW)
        return f"(coalesce(sum({retirements_expr}) {window}, 0) + 1) / (coalesce(sum({starts_expr}) {window}, 0) + 10)"

    # Pre-aggregate by team and race, so even the window partition for null teams has only one row per race.
    team_rates = aggregate(
        starts, TEAM_RACE_KEY, "count_if(retired) AS retirements", "count(*) AS cars"
    ).selectExpr(
        *TEAM_RACE_KEY,
        f"{build_rate_expr('constructor_id', 'retirements', 'cars')} AS team_rate",
    )
    driver_rates = starts.selectExpr(
        "*", f"{build_rate_expr('driver_id', 'int(retired)', '1')} AS driver_rate"
    )

    features = {
        f"{entity}_log_odds": f"ln({entity}_rate / (1 - {entity}_rate))"
        for entity in ("team", "driver")
    }
    samples = join_null_safe(
        driver_rates, team_rates, TEAM_RACE_KEY, "inner"
    ).selectExpr(
        *key_columns,
        "retired",
        "team_rate AS baseline",
        *(f"{expr} AS {name}" for name, expr in features.items()),
    )
    return _build_forecast(
        samples,
        key_columns,
        list(features),
        "retired",
        "p_retire",
        first_holdout_season,
        intercept=True,
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Evaluate the probabilities ``p`` against the ``happened`` label per ``scorer``. ``auc`` gives ties half credit."""
    score_stats = aggregate(
        predictions,
        ["scorer", "p"],
        "count_if(happened) AS hits",
        "count_if(NOT happened) AS misses",
        "sum(p) AS expected",
        "sum(pow(p - int(happened), 2)) AS squared_error",
    )
    return aggregate(
        add_running_total(
            score_stats, ["scorer"], [col("p")], "misses", "misses_so_far"
        ),
        ["scorer"],
        "sum(hits + misses) AS cases",
        "sum(hits) / sum(hits + misses) AS observed_share",
        "sum(expected) / sum(hits + misses) AS mean_probability",
        "sum(squared_error) / sum(hits + misses) AS mean_squared_error",
        "try_divide(sum(hits * (misses_so_far - misses / 2)), double(sum(hits)) * sum(misses)) AS auc",
    )


def _build_forecast(
    samples: DataFrame,
    key_columns: Sequence[str],
    features: Sequence[str],
    outcome: str,
    probability_column: str,
    first_holdout_season: int,
    intercept: bool,
) -> Forecast:
    samples = materialize(samples)
    training = samples.filter(f"season < {first_holdout_season:d}")
    fit = partial(
        _fit_log_odds, features=features, outcome=outcome, intercept=intercept
    )
    log_odds = fit(training, _select_prior_precision(training, outcome, fit))
    holdout = samples.filter(f"season >= {first_holdout_season:d}").selectExpr(
        "*", f"1 / (1 + exp(-({log_odds}))) AS {probability_column}"
    )
    predictions = holdout.selectExpr(
        f"{outcome} AS happened",
        f"stack(2, 'model', {probability_column}, 'baseline', baseline) AS (scorer, p)",
    )
    return Forecast(
        holdout.selectExpr(*key_columns, outcome, probability_column),
        quality(predictions),
    )


def _select_prior_precision(
    training: DataFrame, outcome: str, fit: Callable[[DataFrame, float], str]
) -> float:
    """Select the prior precision with the lowest mean squared error on the last training season.

    Candidates are fitted on the earlier seasons. With fewer than two seasons, default to the first precision.
    """
    first_season, last_season = training.selectExpr(
        "min(season)", "max(season)"
    ).first()
    if first_season == last_season:
        return PRIOR_PRECISIONS[0]
    candidates = run_concurrently(
        training.sparkSession,
        partial(fit, training.filter(f"season < {last_season}")),
        PRIOR_PRECISIONS,
    )
    mse_exprs = (
        f"round(avg(pow(1 / (1 + exp(-({log_odds}))) - int({outcome}), 2)), {WEIGHT_PLACES})"
        for log_odds in candidates
    )
    validation_errors = (
        training.filter(f"season = {last_season}").selectExpr(*mse_exprs).first()
    )
    return PRIOR_PRECISIONS[validation_errors.index(min(validation_errors))]


def _fit_log_odds(
    training: DataFrame,
    precision: float,
    features: Sequence[str],
    outcome: str,
    intercept: bool,
) -> str:
    """Fit a logistic regression and return its log-odds as an expression, so scoring runs in plain SQL.

    Single-class training data falls back to the smoothed base rate, which gives even odds for empty input.
    """
    n_positive, n_negative = training.selectExpr(
        f"count_if({outcome})", f"count_if(NOT {outcome})"
    ).first()
    if not (n_positive and n_negative):
        return f"ln({n_positive + 1} / {n_negative + 1})"
    labelled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(
        training.selectExpr(
            *features,
            f"double({outcome}) AS label",
            f"{BASELINE_LOG_ODDS} AS head_start",
        )
    )
    # Spark applies the penalty relative to the mean loss, so divide the precision by the data's Fisher information.
    reg_param = precision * (n_positive + n_negative) / (n_positive * n_negative)
    regression = GeneralizedLinearRegression(
        family="binomial",
        offsetCol="head_start",
        regParam=reg_param,
        fitIntercept=intercept,
    )
    model = regression.fit(labelled)
    weights = zip(
        [model.intercept, *model.coefficients.toArray()], ["1", *features], strict=True
    )
    linear_terms = (
        f"{weight:.{WEIGHT_PLACES}f}D * {feature}" for weight, feature in weights
    )
    return " + ".join([BASELINE_LOG_ODDS, *linear_terms])
