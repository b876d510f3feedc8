"""Commands that train the next-hour models on silver and generate forecasts."""

import time

from ticklake.commands.deployment import Deployment
from ticklake.jobs import forecasts


def train(lake: Deployment) -> None:
    """Train the next-hour models on silver and save them under a new MODEL_VERSION."""
    model_dir = _model_folder(lake)
    hourly_bars = forecasts.materialize_hourly_bars(lake.silver_ticks())
    for forecaster in forecasts.FORECASTERS:
        forecasts.train_and_evaluate(forecaster, hourly_bars, model_dir)


def forecast(lake: Deployment) -> None:
    """Forecast each symbol's direction and range for the current hour using MODEL_VERSION."""
    model_dir = _model_folder(lake)
    table = forecasts.forecast_table(lake.spark, lake.path("forecasts"))
    forecast_time = lake.settings.number("FORECAST_TIME", int(time.time()))
    forecasts.upsert_forecasts(table, lake.silver_ticks(), model_dir, forecast_time)


def _model_folder(lake: Deployment) -> str:
    (version,) = lake.settings.require("MODEL_VERSION")
    return f"{lake.path('models')}/{version}"
