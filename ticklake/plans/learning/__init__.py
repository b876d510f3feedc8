"""Plans that train models on the tick history and return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.clock import HOUR
from ticklake.jobs.forecasts import materialize_hourly_bars, train_and_evaluate
from ticklake.models import anomalies, day_kinds, next_move, next_range, regimes
from ticklake.models.market_factor import compute_factor_loadings
from ticklake.models.training import save_and_reload
from ticklake.operators.bars import compute_hourly_returns
from ticklake.plans.inputs import (
    read_history_closes,
    read_tick_history,
    read_usable_history,
)
from ticklake.sources.lake import replace_table
from ticklake.workspace import materialize, make_temp_path


def market_factor_loadings(spark: SparkSession, data: str) -> DataFrame:
    """Compute each symbol's loading on the common market factor of hourly returns.

    The factor is the first principal component, and ``variance_share`` is its explained variance
    ratio. Symbols need at least twelve returns with non-zero variance.
    """
    return compute_factor_loadings(
        compute_hourly_returns(read_history_closes(spark, data, HOUR))
    )


def next_move_classifier(spark: SparkSession, data: str) -> DataFrame:
    """Predict the probability of a higher close for each hour of the last three days.

    The model is trained on earlier days, and the holdout rows include their true labels for
    evaluation. The model is saved with its error metrics and those of a baseline.
    """
    hourly_bars = materialize_hourly_bars(read_usable_history(spark, data))
    predictions = train_and_evaluate(
        next_move.FORECASTER, hourly_bars, make_temp_path(spark, "models")
    )
    return _select_hourly_columns(predictions, "went_up", "up_probability")


def volatility_forecast(spark: SparkSession, data: str) -> DataFrame:
    """Forecast the next-hour price range for the last three days, training on earlier days.

    The forecast lets alert thresholds adapt to each symbol's current volatility. The holdout rows
    include the actual range, defined as ``log(high / low)``.
    """
    hourly_bars = materialize_hourly_bars(read_usable_history(spark, data))
    predictions = train_and_evaluate(
        next_range.FORECASTER, hourly_bars, make_temp_path(spark, "models")
    )
    return _select_hourly_columns(
        predictions, "this_range", "next_range", "predicted_range"
    )


def trading_day_clusters(spark: SparkSession, data: str) -> DataFrame:
    """Assign each symbol's trading days to five clusters.

    K-means on daily return, range and activity separates rallies and sell-offs from quiet days
    without manual thresholds. The saved model can assign new days to the clusters.
    """
    features = materialize(
        day_kinds.compute_daily_features(read_usable_history(spark, data)), "days"
    )
    if features.isEmpty():
        return features.withColumn("cluster", F.lit(0))
    model = save_and_reload(
        day_kinds.train(features), make_temp_path(spark, "day-kinds")
    )
    return day_kinds.assign(model, features)


def tick_anomaly_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score every tick and classify it as normal, a real price move or a feed error.

    A fixed threshold cannot distinguish a crash from a misplaced decimal point. The score is the
    deviation from the price implied by the market and the neighbouring bars, normalized by the
    symbol's noise level. A price that stays stale while the market moves is scored by how unlikely
    that is for its symbol.
    """
    ticks = read_tick_history(spark, data).drop("ingest_time")
    levels = anomalies.compute_bar_levels(ticks)
    profiles = replace_table(
        anomalies.estimate_symbol_profiles(levels), make_temp_path(spark, "behaviour")
    )
    return anomalies.score_ticks(ticks, levels, profiles)


def volatility_regimes(spark: SparkSession, data: str) -> DataFrame:
    """Segment each symbol's history into alternating calm and turbulent regimes.

    Alerts can then be raised in calm periods and suppressed in turbulent ones. Volatility is
    measured relative to each symbol's baseline, and k-means learns the two regime centroids.
    """
    volatility_df = materialize(
        regimes.compute_hourly_volatility(read_usable_history(spark, data)),
        "volatility",
    )
    stress_df = materialize(regimes.with_stress(volatility_df), "stress")
    model = save_and_reload(regimes.train(stress_df), make_temp_path(spark, "regimes"))
    return regimes.segment_regimes(model, stress_df)


def _select_hourly_columns(predictions: DataFrame, *columns: str) -> DataFrame:
    return predictions.select(
        "symbol", F.timestamp_seconds("bar_start").alias("hour_start"), *columns
    )
