"""Plain pandas versions of the steps that most analytics start with."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.comparing import collect_rows


def to_pandas(result: DataFrame) -> pd.DataFrame:
    """A result with its instants as epoch seconds."""
    return pd.DataFrame(collect_rows(result), columns=result.columns)


def load_all_ticks(data: str) -> pd.DataFrame:
    """The recorded ticks with ``ingested``, their ingest time where that is valid."""
    ticks = pd.read_parquet(f"{data}/raw_ticks.parquet")
    layout = "%Y-%m-%d %H:%M:%S"
    ingested = pd.to_datetime(ticks.ingest_time, format=layout, errors="coerce")
    return ticks.assign(
        ingested=ingested.where(ingested.dt.strftime(layout) == ticks.ingest_time)
    )


def load_valid_ticks(data: str) -> pd.DataFrame:
    """The ticks that analytics use, ordered by time and then by price."""
    ticks = load_all_ticks(data).dropna(subset=["symbol", "timestamp"])
    ticks = ticks[np.isfinite(ticks.price_usd) & (ticks.price_usd > 0)]
    return ticks.astype({"timestamp": "int64"}).sort_values(["timestamp", "price_usd"])


def group_by_bar(ticks: pd.DataFrame, length: int):
    """The ticks grouped by symbol and start of bar."""
    return ticks.groupby(
        ["symbol", (ticks.timestamp // length * length).rename("start")]
    )


def get_close_prices(data: str, length: int) -> dict[tuple[str, int], float]:
    """The last price for each symbol and start of bar."""
    return group_by_bar(load_valid_ticks(data), length).price_usd.last().to_dict()
