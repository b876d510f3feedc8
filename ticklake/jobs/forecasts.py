"""Training and batch inference jobs for the next-hour forecast models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.clock import HOUR, WEEK, utc_date
from ticklake.models import next_move, next_range
from ticklake.models.training import (
    Forecaster,
    save_report,
    save_and_reload,
    split_by_time,
)
from ticklake.operators.bars import build_bars
from ticklake.sources.lake import LakeTable
from ticklake.workspace import materialize

FORECASTERS = (next_move.FORECASTER, next_range.FORECASTER)

# The longest lookback window used by any feature.
_FEATURE_LOOKBACK = WEEK


def materialize_hourly_bars(ticks: DataFrame) -> DataFrame:
    """Materialize hourly bars from the usable ``ticks``. These are the models' only input."""
    return materialize(build_bars(ticks, HOUR), "hours")


def train_and_evaluate(
    forecaster: Forecaster, hourly_bars: DataFrame, models_dir: str
) -> DataFrame:
    """Train with the latest ``hourly_bars`` held out; return the holdout scored by the saved model.

    The model is saved in a new subdirectory of ``models_dir``, along with evaluation metrics for
    the model and a baseline.
    """
    output_dir = f"{models_dir}/{forecaster.name}"
    labeled_df = forecaster.examples(hourly_bars).filter(
        F.col(forecaster.answer).isNotNull()
    )
    train_df, holdout_df = split_by_time(
        materialize(labeled_df, "examples"), hourly_bars
    )
    model = save_and_reload(forecaster.train(train_df), f"{output_dir}/model")
    scored_df = forecaster.score(model, holdout_df)
    save_report(
        hourly_bars.sparkSession, output_dir, forecaster.evaluate(scored_df, train_df)
    )
    return scored_df


def forecast_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the forecast table, keyed by symbol and the target hour's ``hour_start``."""
    schema = (
        "symbol string, hour_start timestamp, up_probability double, predicted_range double,"
        " date date"
    )
    return LakeTable(spark, path, schema, partition_by="date")


def upsert_forecasts(
    table: LakeTable, ticks: DataFrame, models_dir: str, now: int
) -> None:
    """Upsert forecasts for the hour containing epoch second ``now``, using the saved models.

    Only ticks from earlier hours are read. A model's prediction is null for any symbol that lacks
    the recent price history it needs.
    """
    target_hour = now // HOUR * HOUR
    previous_hour = target_hour - HOUR
    recent_ticks = ticks.filter(
        F.col("timestamp").between(previous_hour - _FEATURE_LOOKBACK, target_hour - 1)
    )
    hourly_bars = materialize_hourly_bars(recent_ticks)

    def predict(forecaster: Forecaster) -> DataFrame:
        model = forecaster.model_type.load(f"{models_dir}/{forecaster.name}/model")
        features_df = forecaster.examples(hourly_bars).filter(
            F.col("bar_start") == previous_hour
        )
        return forecaster.score(model, features_df).select(
            "symbol", forecaster.prediction
        )

    moves_df, ranges_df = map(predict, FORECASTERS)
    forecasts_df = moves_df.join(ranges_df, "symbol", "full").withColumns(
        {
            "hour_start": F.timestamp_seconds(F.lit(target_hour)),
            "date": utc_date(F.lit(target_hour)),
        }
    )
    table.upsert(materialize(forecasts_df, "outlook"), ["symbol", "hour_start"])
