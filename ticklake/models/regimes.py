"""Detection of calm and turbulent volatility regimes in each symbol's history."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ticklake.functions.clock import FIVE_MINUTES, HOUR, floor_to
from ticklake.operators.bars import (
    FIVE_MINUTE_TIMELINE,
    HOURLY_TIMELINE,
    compute_closes,
)
from ticklake.operators.runs import find_runs

_SMOOTHING_SECONDS = 3 * HOUR

# Cap volatility at this multiple of the median, so a single bad price cannot start a regime.
_MAX_STRESS = 5.0

# Hysteresis: switch regimes only once stress is this fraction of the way to the other centroid.
_SWITCH_SHARE = 0.6


def compute_hourly_volatility(ticks: DataFrame) -> DataFrame:
    """Compute the mean absolute log return, scaled to one hour, per symbol and observed hour.

    Returns are taken between consecutive five-minute closes, so a symbol's first bar has none.
    """
    bars = FIVE_MINUTE_TIMELINE.with_previous(
        compute_closes(ticks, FIVE_MINUTES),
        previous_close="close_price",
        previous_start="bar_start",
    )
    elapsed_hours = (F.col("bar_start") - F.col("previous_start")) / HOUR
    abs_return = F.abs(F.log("close_price") - F.log("previous_close")) / F.sqrt(
        elapsed_hours
    )
    by_hour = bars.groupBy("symbol", floor_to("bar_start", HOUR).alias("bar_start"))
    return by_hour.agg(F.avg(abs_return).alias("volatility"))


def with_stress(hourly_volatility: DataFrame) -> DataFrame:
    """Add ``stress``: smoothed volatility as a multiple of the symbol's median nonzero volatility.

    Normalizing puts pegged and volatile symbols on the same scale, so they can share one model.
    """
    volatility = F.col("volatility")
    medians = (
        hourly_volatility.filter(volatility > 0)
        .groupBy("symbol")
        .agg(F.percentile_approx(volatility, 0.5).alias("usual"))
    )
    normalized = F.when(volatility == 0, 0.0).otherwise(volatility / F.col("usual"))
    capped = F.when(normalized > _MAX_STRESS, _MAX_STRESS).otherwise(normalized)

    def smooth_stress(window: WindowSpec) -> dict[str, Column]:
        # Add one pseudo-observation at the median to stabilize symbols with sparse ticks.
        frame = window.rangeBetween(-_SMOOTHING_SECONDS, _SMOOTHING_SECONDS)
        total = F.coalesce(F.sum(capped).over(frame), F.lit(0.0))
        return {"stress": (total + 1) / (F.count(capped).over(frame) + 1)}

    joined = hourly_volatility.join(medians, "symbol", "left")
    return HOURLY_TIMELINE.with_nearby(
        joined, smooth_stress, _SMOOTHING_SECONDS, _SMOOTHING_SECONDS
    ).drop("usual")


def train(hourly_stress: DataFrame) -> KMeansModel:
    """Cluster stress into two regimes with k-means. Empty input yields only a calm cluster."""
    prior = hourly_stress.sparkSession.range(1, numPartitions=1).select(F.lit(1.0))
    assembler = VectorAssembler(inputCols=["stress"], outputCol="features")
    assembled = assembler.transform(hourly_stress.select("stress").union(prior))
    return KMeans(k=2, seed=0, maxIter=50, tol=1e-3).fit(assembled)


def segment_regimes(model: KMeansModel, hourly_stress: DataFrame) -> DataFrame:
    """Return each symbol's alternating regimes with observed hours and mean hourly volatility."""
    centroids = [float(centroid[0]) for centroid in model.clusterCenters()]
    calm, turbulent = min(centroids), max(centroids)
    margin = _SWITCH_SHARE * (turbulent - calm)
    stress = F.col("stress")
    label = F.when(stress <= turbulent - margin, "calm").when(
        stress > calm + margin, "turbulent"
    )
    labelled = HOURLY_TIMELINE.with_earlier(
        hourly_stress.withColumn("regime", label),
        last_clear=(
            F.max,
            F.when(F.col("regime").isNotNull(), F.struct("bar_start", "regime")),
        ),
    )
    regime = F.coalesce("regime", "last_clear.regime", F.lit("calm"))
    volatility = F.col("volatility")
    runs = find_runs(
        labelled.withColumn("regime", regime),
        HOURLY_TIMELINE,
        "regime",
        stress=stress,
        volatility=volatility,
        measured=volatility.isNotNull().cast("int"),
    )
    return runs.select(
        "symbol",
        F.timestamp_seconds("run_start").alias("regime_start"),
        F.timestamp_seconds(F.col("run_end") + HOUR).alias("regime_end"),
        "regime",
        F.col("run_rows").alias("observed_hours"),
        F.try_divide("volatility", "measured").alias("hourly_volatility"),
        (stress / F.col("run_rows")).alias("stress"),
    )
