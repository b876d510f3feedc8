"""Predict the probability that a symbol closes higher in the next hour."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ticklake.functions.clock import HOUR
from ticklake.models.training import Forecaster, add_prior_examples
from ticklake.operators.bars import HOURLY_TIMELINE

FEATURES = ["momentum", "finish", "jump", "unchanged", "market", "catch_up"]

# Log returns saturate at about the size of a volatile hour's move, so bad prices cannot dominate.
_RETURN_SCALE = 0.01
_JUMP_THRESHOLD = 0.1


def examples(hours: DataFrame) -> DataFrame:
    """Build features and the next-hour ``went_up`` label for each hourly bar with a previous close.

    ``finish`` is the close relative to the hour's mean price. ``catch_up`` is the market return,
    weighted by the fraction of the hour remaining after the symbol's last tick. No feature looks
    ahead of its own hour.
    """
    close = F.col("close.price_usd")

    def get_adjacent_closes(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_close": F.max(close).over(window.rangeBetween(-HOUR, -1)),
            "next_close": F.max(close).over(window.rangeBetween(1, HOUR)),
        }

    log_return = F.log(close / F.col("previous_close"))
    returns = (
        HOURLY_TIMELINE.with_nearby(hours, get_adjacent_closes, before=HOUR, after=HOUR)
        .filter(F.col("previous_close").isNotNull())
        .withColumn("momentum", _squash_return(log_return))
    )
    market = returns.groupBy("bar_start").agg(F.avg("momentum").alias("market"))
    remaining_fraction = 1 - (F.col("close.timestamp") - F.col("bar_start")) / HOUR
    return returns.join(market, "bar_start").select(
        "symbol",
        "bar_start",
        (F.col("next_close") > close).alias("went_up"),
        "momentum",
        _squash_return(F.log(close / F.col("avg_price"))).alias("finish"),
        F.when(F.abs(log_return) > _JUMP_THRESHOLD, F.signum(log_return))
        .otherwise(0.0)
        .alias("jump"),
        (log_return == 0).cast("double").alias("unchanged"),
        "market",
        (F.col("market") * remaining_fraction).alias("catch_up"),
    )


def train(training: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the output of :func:`examples`."""
    labelled = training.withColumn("label", F.col("went_up").cast("double"))
    regression = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5)
    return regression.fit(
        _assemble_features(add_prior_examples(labelled, FEATURES, [0.0, 1.0]))
    )


def score(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Add the predicted ``up_probability`` to each row."""
    up_probability = vector_to_array("probability")[1].alias("up_probability")
    return model.transform(_assemble_features(rows)).select(
        *rows.columns, up_probability
    )


def evaluate(scored: DataFrame, training: DataFrame) -> dict[str, float | None]:
    """Compute the mean squared error (Brier score) and ROC AUC of the model and its baselines.

    The error baseline always predicts the positive class rate in ``training``. The AUC baseline
    ranks by momentum, assuming that the last move continues.
    """
    label = F.col("went_up").cast("double")
    base_rate = training.agg(F.avg(label)).first()[0]
    errors = scored.agg(
        F.avg((F.col("up_probability") - label) ** 2).alias("model_squared_error"),
        F.avg((F.lit(base_rate) - label) ** 2).alias("baseline_squared_error"),
    ).first()

    def compute_roc_auc(prediction_col: str) -> float | None:
        if errors["model_squared_error"] is None:
            return None
        predictions = scored.select(prediction_col, label.alias("label"))
        return BinaryClassificationEvaluator(rawPredictionCol=prediction_col).evaluate(
            predictions
        )

    return errors.asDict() | {
        "model_roc_area": compute_roc_auc("up_probability"),
        "baseline_roc_area": compute_roc_auc("momentum"),
    }


FORECASTER = Forecaster(
    name="next-move",
    answer="went_up",
    prediction="up_probability",
    model_type=LogisticRegressionModel,
    examples=examples,
    train=train,
    score=score,
    evaluate=evaluate,
)


def _squash_return(log_return: Column) -> Column:
    return F.tanh(log_return / _RETURN_SCALE)


def _assemble_features(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
