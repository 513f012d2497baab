"""Logistic regression model of a sales opportunity's win probability."""

from __future__ import annotations

import datetime
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    equal_null,
    exp,
    ifnull,
    isnull,
    lit,
    log,
    log1p,
    signum,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from reportloom.operators.keys import SERIES_ORDER
from reportloom.operators.ordering import last_per_group

# Upstream stage names for closed opportunities.
WON_STAGE = "Ganada"
LOST_STAGE = "Perdida"

# L2 regularization strength. It is divided by the example count, so it weakens as the training set grows.
_PRIOR_EXAMPLES = 2.0
# Smoothing pseudo-count per channel, applied at the win rate predicted by the other features.
_CHANNEL_PRIOR_EXAMPLES = 5.0


@dataclass(frozen=True)
class WinModel:
    """Logistic regression on contacts and amount, with a log-odds offset for each channel seen in training.

    ``regression`` is one row of ``weights`` and ``intercept``. ``channels`` has one row per channel and is unbounded.
    """

    regression: DataFrame
    channels: DataFrame

    @classmethod
    def fit(cls, training_data: DataFrame) -> WinModel:
        """Fit on opportunities with a non-null ``won`` label. With no training data, every probability is 0.5."""
        weights, intercept = _fit_regression(training_data)
        prior_rate = avg(_probability(_log_odds(weights, intercept)))
        smoothed_wins = count_if("won") + _CHANNEL_PRIOR_EXAMPLES * prior_rate
        smoothed_losses = count_if(~col("won")) + _CHANNEL_PRIOR_EXAMPLES * (
            1 - prior_rate
        )
        offset = log(
            try_divide(smoothed_wins * (1 - prior_rate), smoothed_losses * prior_rate)
        )
        one_row = training_data.sparkSession.range(1, numPartitions=1)
        return cls(
            one_row.select(
                lit(weights).alias("weights"), lit(intercept).alias("intercept")
            ),
            training_data.groupBy("channel").agg(offset.alias("shift")),
        )

    def score(self, opportunities: DataFrame) -> DataFrame:
        """Add ``win_probability``. A null channel is its own category, and unseen channels get a zero offset."""
        channel_offsets = self.channels.toDF("_channel", "_shift")
        log_odds = _log_odds(*self.regression.first()) + zeroifnull("_shift")
        return (
            opportunities.join(
                channel_offsets, equal_null("channel", "_channel"), "left"
            )
            .withColumn("win_probability", _probability(log_odds))
            .drop(*channel_offsets.columns)
        )


def is_won() -> Column:
    """Return true for a won opportunity, false for a lost one, and null for an open one."""
    return when(col("stage").isin(WON_STAGE, LOST_STAGE), col("stage") == WON_STAGE)


def label_opportunities(records: DataFrame, test_from: datetime.date) -> DataFrame:
    """Return each opportunity's latest record with its ``won`` label and ``split`` (open, train or test).

    Closed opportunities opened on or after ``test_from`` form the test split.
    """
    is_in_test_period = col("opened_on") >= to_date(lit(test_from.isoformat()))
    return (
        last_per_group(records, ["tenant_id", "opportunity_id"], SERIES_ORDER)
        .withColumn("won", is_won())
        .withColumn(
            "split",
            when(isnull("won"), "open")
            .when(is_in_test_period, "test")
            .otherwise("train"),
        )
        .select(
            "tenant_id",
            "opportunity_id",
            "channel",
            "contacts",
            "amount",
            "won",
            "split",
        )
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the test Brier scores of the model and a baseline that always predicts the train win rate."""
    is_train = col("split") == "train"
    is_test = col("split") == "test"
    label = col("won").cast("double")
    train_rate = ifnull(avg(when(is_train, label)), lit(0.5))
    test_rate = avg(when(is_test, label))
    return scored.agg(
        count_if(is_train).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
        avg(when(is_test, (col("win_probability") - label) ** 2)).alias("test_error"),
        (test_rate * (1 - train_rate) ** 2 + (1 - test_rate) * train_rate**2).alias(
            "baseline_error"
        ),
    )


def _fit_regression(training_data: DataFrame) -> tuple[list[float], float]:
    example_count, win_count = training_data.select(count("*"), count_if("won")).first()
    if win_count in (0, example_count):
        return [0.0] * len(_features()), math.log(
            (win_count + 1) / (example_count - win_count + 1)
        )
    model = LogisticRegression(regParam=_PRIOR_EXAMPLES / example_count, tol=1e-4).fit(
        training_data.select(
            array_to_vector(array(_features())), col("won").cast("double")
        ).toDF("features", "label")
    )
    return model.coefficients.toArray().tolist(), model.intercept


def _features() -> list[Column]:
    """Return log-scaled contacts and amount, plus a missing-value indicator for each."""
    log_features = [
        signum(name) * log1p(F.abs(name)) for name in ("contacts", "amount")
    ]
    return [
        zeroifnull(feature.cast("double"))
        for feature in (*log_features, isnull("contacts"), isnull("amount"))
    ]


def _log_odds(weights: list[float], intercept: float) -> Column:
    return sum(
        (
            feature * weight
            for weight, feature in zip(weights, _features(), strict=True)
        ),
        lit(intercept),
    )


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
