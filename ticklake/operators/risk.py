"""Hourly value at risk (VaR) and expected shortfall from each symbol's recent history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import HOUR
from ticklake.operators.bars import HOURLY_TIMELINE, get_consecutive_closes
from ticklake.workspace import materialize


def compute_hourly_risk(
    hourly_closes: DataFrame, history: int = 100, tail: int = 5
) -> DataFrame:
    """Return each hour's ``loss`` with risk metrics computed from earlier hours only.

    A loss is the fractional decline from the immediately preceding hour's close. The lookback
    covers the previous ``history`` losses, regardless of gaps. ``value_at_risk`` is the minimum of
    its ``tail`` largest losses and ``expected_shortfall`` is their mean. An hour is ``breached``
    if its loss exceeds its value at risk. Hours with insufficient history are dropped.
    """
    if not 0 < tail <= history:
        raise ValueError(
            "The tail must hold at least one loss and at most the whole history"
        )
    loss = (F.col("previous_close") - F.col("close_price")) / F.col("previous_close")
    close_pairs = get_consecutive_closes(hourly_closes, HOUR)
    losses = materialize(
        close_pairs.select("symbol", "bar_start", loss.alias("loss")), "losses"
    )
    sorted_losses = F.sort_array(F.slice("recent", 1, history), asc=False)
    value_at_risk = F.element_at("worst", tail)
    shortfall = F.aggregate("worst", F.lit(0.0), lambda acc, x: acc + x) / tail
    return (
        HOURLY_TIMELINE.with_recent(losses, "loss", history + 1, "recent")
        .filter(F.size("recent") > history)
        .withColumn("worst", F.slice(sorted_losses, 1, tail))
        .select(
            "symbol",
            F.timestamp_seconds("bar_start").alias("hour_start"),
            "loss",
            value_at_risk.alias("value_at_risk"),
            shortfall.alias("expected_shortfall"),
            (F.col("loss") > value_at_risk).alias("breached"),
        )
    )
