"""Hourly price shape vectors and similarity search over their history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import FIVE_MINUTES, HOUR, floor_to, seconds_to_timestamp
from ticklake.operators.bars import compute_closes
from ticklake.operators.neighbours import find_nearest_neighbours
from ticklake.workspace import materialize

_BAR_COLUMNS = [f"bar_{index}" for index in range(HOUR // FIVE_MINUTES)]


def build_hourly_shape_vectors(ticks: DataFrame, min_bars: int = 4) -> DataFrame:
    """Build a mean-centred unit ``vector`` of the twelve five-minute closes per symbol and hour.

    The dot product of two vectors is the Pearson correlation of their closes. Empty bars are
    forward-filled within the hour, and leading ones are back-filled. Flat hours are dropped.
    """
    close = F.col("close_price")
    offset = F.pmod("bar_start", F.lit(HOUR))
    pivoted_closes = [
        F.max(F.when(offset == index * FIVE_MINUTES, close)).alias(name)
        for index, name in enumerate(_BAR_COLUMNS)
    ]
    extremes = [F.min(close).alias("low"), F.max(close).alias("high")]
    low, high = F.col("low"), F.col("high")
    hourly_df = (
        compute_closes(ticks, FIVE_MINUTES)
        .groupBy("symbol", floor_to("bar_start", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("bars"), *extremes, *pivoted_closes)
        .filter((F.col("bars") >= min_bars) & (low < high))
    )
    filled = [
        F.coalesce(*_BAR_COLUMNS[i::-1], *_BAR_COLUMNS[i + 1 :])
        for i in range(len(_BAR_COLUMNS))
    ]
    scaled = {
        name: (value - low) / (high - low) for name, value in zip(_BAR_COLUMNS, filled)
    }
    values = [F.col(name) for name in _BAR_COLUMNS]
    centred = [value - F.col("mean") for value in values]
    return (
        hourly_df.withColumns(scaled)
        .withColumn("mean", sum(values) / len(values))
        .withColumn("length", F.sqrt(sum(value * value for value in centred)))
        .withColumn("vector", F.array(*(value / F.col("length") for value in centred)))
        .select("symbol", seconds_to_timestamp("hour_start"), "vector")
    )


def find_similar_hours(
    ticks: DataFrame, top_k: int = 5, num_probes: int = 12
) -> DataFrame:
    """Find each shape's ``top_k`` nearest neighbours in its ``num_probes`` closest clusters."""
    indexed = build_hourly_shape_vectors(ticks).withColumn(
        "id", F.monotonically_increasing_id()
    )
    shapes = materialize(indexed, "shapes")
    id_lookup = shapes.select("id", "symbol", "hour_start")
    return (
        find_nearest_neighbours(shapes, top_k, num_probes)
        .join(id_lookup, "id")
        .join(
            id_lookup.toDF("match_id", "match_symbol", "match_hour_start"), "match_id"
        )
        .select(
            "symbol",
            "hour_start",
            "place",
            "match_symbol",
            "match_hour_start",
            "similarity",
        )
    )
