"""Cluster trading days by return, range and activity."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import DAY, utc_date
from ticklake.operators.bars import build_bars

logger = logging.getLogger(__name__)

FEATURES = ["day_return", "day_range", "activity"]

_NUM_RESTARTS = 20


def compute_daily_features(ticks: DataFrame) -> DataFrame:
    """Compute the features for each event date and symbol, all on a natural log scale."""
    return build_bars(ticks, DAY).select(
        utc_date("bar_start").cast("string").alias("date"),
        "symbol",
        F.log(F.col("close.price_usd") / F.col("open.price_usd")).alias("day_return"),
        F.log(F.col("high_price") / F.col("low_price")).alias("day_range"),
        F.log("tick_count").alias("activity"),
    )


def train(daily_features: DataFrame, num_clusters: int = 5) -> PipelineModel:
    """Fit the scaler and k-means model. Persist ``daily_features`` first, as it is read repeatedly.

    K-means is sensitive to initialization, so it is restarted until no cluster is unused and the
    cost is no worse than a baseline that splits days by above-average return and activity. If no
    attempt qualifies, the best one is returned with a warning.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="measures")
    assembled = assembler.transform(daily_features)
    scaler = StandardScaler(
        withMean=True, inputCol="measures", outputCol="features"
    ).fit(assembled)
    points = scaler.transform(assembled)

    max_clusters = (
        daily_features.select(*FEATURES).distinct().limit(num_clusters).count()
    )
    baseline_cost = _compute_baseline_cost(points)
    k_means = KMeans(k=num_clusters, maxIter=100, tol=1e-3, predictionCol="cluster")
    attempts = []
    for seed in range(_NUM_RESTARTS):
        model = k_means.setSeed(seed).fit(points)
        unused_clusters = max_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        attempts.append((unused_clusters, model.summary.trainingCost, seed, model))
        if unused_clusters == 0 and model.summary.trainingCost <= baseline_cost + 1e-9:
            break
    else:
        unused_clusters, cost, *_ = min(attempts)
        message = (
            "K-means fell short in %d attempts: %d kinds unused, cost %g against %g"
        )
        logger.warning(message, _NUM_RESTARTS, unused_clusters, cost, baseline_cost)
    return PipelineModel([assembler, scaler, min(attempts)[-1]])


def assign(model: PipelineModel, daily_features: DataFrame) -> DataFrame:
    """Add each day's predicted ``cluster``. The input may include days not seen in training."""
    return model.transform(daily_features).select(*daily_features.columns, "cluster")


def _compute_baseline_cost(points: DataFrame) -> float:
    """Compute the within-cluster sum of squares for the four return/activity quadrants."""
    scaled = dict(
        zip(FEATURES, (vector_to_array("features")[i] for i in range(len(FEATURES))))
    )
    quadrant_costs = points.groupBy(
        scaled["day_return"] > 0, scaled["activity"] > 0
    ).agg(
        (F.count("*") * sum(F.var_pop(value) for value in scaled.values())).alias(
            "cost"
        )
    )
    return quadrant_costs.agg(F.sum("cost")).first()[0]
