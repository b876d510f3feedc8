"""Regression model that forecasts each symbol's price range for the next hour."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ticklake.functions.clock import DAY, HOUR, WEEK
from ticklake.models.training import Forecaster, add_prior_examples
from ticklake.operators.bars import HOURLY_TIMELINE

FEATURES = [
    "level",
    "recent_level",
    "day_level",
    "day_median",
    "week_median",
    "activity",
    "day_activity",
]

# Scale of the log1p transform: roughly linear for ranges below this value, logarithmic above it.
_RANGE_SCALE = 0.001

# Iteratively reweighted least squares (IRLS). Residuals below the floor all get the same weight.
_IRLS_ITERATIONS = 3
_ERROR_FLOOR = 0.1


def examples(hours: DataFrame) -> DataFrame:
    """Build the features, ``this_range`` and the ``next_range`` target from hourly bars.

    The range is log(high / low). Bars with fewer than two distinct seconds have no range and are
    dropped. Features use no data from later hours.
    """
    this_range = F.log(F.col("high_price") / F.col("low_price"))
    ranges = hours.filter(F.col("open.timestamp") < F.col("close.timestamp")).select(
        "symbol",
        "bar_start",
        this_range.alias("this_range"),
        _to_log_range(this_range).alias("level"),
        F.log("tick_count").alias("activity"),
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_day = window.rangeBetween(-DAY, 0)
        return {
            "next_range": F.max("this_range").over(window.rangeBetween(1, HOUR)),
            "recent_level": F.avg("level").over(window.rangeBetween(-3 * HOUR, 0)),
            "day_level": F.avg("level").over(trailing_day),
            "day_activity": F.avg("activity").over(trailing_day),
            "day": F.collect_list("level").over(trailing_day),
            "week": F.collect_list("level").over(window.rangeBetween(-WEEK, 0)),
        }

    windowed = HOURLY_TIMELINE.with_nearby(
        ranges, build_window_columns, before=WEEK, after=HOUR
    )
    medians = {"day_median": _lower_median("day"), "week_median": _lower_median("week")}
    return windowed.withColumns(medians).drop("day", "week")


def train(training: DataFrame) -> LinearRegressionModel:
    """Fit a median regression of the next range on :func:`examples`, which should be materialized.

    A single bad price gives its hour an extreme range, which would bias a least-squares fit upward.
    IRLS weights each example by its inverse previous residual to minimize absolute error instead.
    """
    labelled = training.withColumn("label", _to_log_range(F.col("next_range")))
    assembled = _assemble_features(add_prior_examples(labelled, FEATURES, [0.0]))
    regression = LinearRegression(regParam=0.001, solver="normal", weightCol="weight")
    weight = 1 / F.greatest(
        F.abs(F.col("label") - F.col("prediction")), F.lit(_ERROR_FLOOR)
    )
    predictions = assembled.withColumn("prediction", F.col("week_median"))
    for _ in range(_IRLS_ITERATIONS):
        model = regression.fit(
            predictions.withColumn("weight", weight).drop("prediction")
        )
        predictions = model.transform(assembled)
    return model


def score(model: LinearRegressionModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_range``."""
    predicted_range = F.expm1(F.greatest("prediction", F.lit(0.0))) * _RANGE_SCALE
    scored = model.transform(_assemble_features(rows))
    return scored.select(*rows.columns, predicted_range.alias("predicted_range"))


def evaluate(scored: DataFrame, training: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the model and of a constant training-median baseline."""
    median = training.agg(F.percentile_approx("next_range", 0.5)).first()[0]
    actual = F.col("next_range")
    metrics = scored.agg(
        F.avg(F.abs(actual - F.col("predicted_range"))).alias("model_absolute_error"),
        F.avg(F.abs(actual - F.lit(median))).alias("baseline_absolute_error"),
    )
    return metrics.first().asDict()


FORECASTER = Forecaster(
    name="next-range",
    answer="next_range",
    prediction="predicted_range",
    model_type=LinearRegressionModel,
    examples=examples,
    train=train,
    score=score,
    evaluate=evaluate,
)


def _to_log_range(price_range: Column) -> Column:
    return F.log1p(price_range / _RANGE_SCALE)


def _lower_median(array_col: str) -> Column:
    return F.get(F.sort_array(array_col), ((F.size(array_col) - 1) / 2).cast("int"))


def _assemble_features(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
