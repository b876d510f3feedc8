"""Shared training utilities: time-based train/holdout splits and model persistence."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.clock import HOUR
from ticklake.sources.files import Folder

logger = logging.getLogger(__name__)

HELD_OUT_HOURS = 72


@dataclass(frozen=True)
class Forecaster:
    """Specification of a model that forecasts a symbol's next hour.

    ``examples`` turns hourly bars into features and the target column named by ``answer``, which is
    null until the next hour is known. ``score`` adds the column named by ``prediction``.
    ``evaluate`` takes the scored and training examples and returns model and baseline errors.
    """

    name: str
    answer: str
    prediction: str
    model_type: type[Model]
    examples: Callable[[DataFrame], DataFrame]
    train: Callable[[DataFrame], Model]
    score: Callable[[Model, DataFrame], DataFrame]
    evaluate: Callable[[DataFrame, DataFrame], dict[str, float | None]]


def split_by_time(
    examples: DataFrame, hourly_bars: DataFrame, held_out_hours: int = HELD_OUT_HOURS
) -> tuple[DataFrame, DataFrame]:
    """Split examples into training and held-out sets at ``held_out_hours`` before the latest bar.

    Each target comes from the following hour, so the last example before the cutoff is excluded
    from both sets to avoid leaking held-out data into training.
    """
    latest_start = hourly_bars.agg(F.max("bar_start")).first()[0] or 0
    cutoff = latest_start - held_out_hours * HOUR
    start = F.col("bar_start")
    return examples.filter(start + HOUR < cutoff), examples.filter(start >= cutoff)


def add_prior_examples(
    examples: DataFrame, features: list[str], labels: list[float]
) -> DataFrame:
    """Select ``features`` and ``label``, and append one all-zero example for each of ``labels``.

    These rows have negligible effect alongside real data, but give a neutral model on empty input.
    """
    priors = examples.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(0.0).alias(name) for name in features),
        F.explode(F.lit(labels)).alias("label")
    )
    return examples.select(*features, "label").unionByName(priors)


def save_and_reload(model: Model, path: str) -> Model:
    """Save ``model`` to a new path and load it from there, as a scoring job would."""
    model.save(path)
    logger.info("Saved a %s to %s", type(model).__name__, path)
    return type(model).load(path)


def save_report(
    spark: SparkSession, folder: str, metrics: dict[str, float | None]
) -> None:
    """Log a model's held-out error metrics and write them to ``held_out.json`` in ``folder``."""
    logger.info("Held-out errors of the model in %s: %s", folder, metrics)
    Folder(spark, folder).write_text("held_out.json", json.dumps(metrics, indent=2))
