"""Builders for small test datasets. All symbols, prices and messages are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.sources.replay import Replay

# 2024-01-01 00:00:00 UTC
START_EPOCH = 1704067200

_TIMESTAMP = pa.timestamp("us", tz="UTC")
_TEXT, _LONG = pa.string(), pa.int64()
SCHEMAS = {
    "raw_ticks": dict(
        symbol=_TEXT, price_usd=pa.float64(), timestamp=_LONG, ingest_time=_TEXT
    ),
    "topic_messages": dict(
        partition_id=_LONG,
        message_offset=_LONG,
        appended_at=_TIMESTAMP,
        value=pa.binary(),
    ),
    "bronze_lines": dict(
        file_path=_TEXT, partition_id=_LONG, message_offset=_LONG, line=_TEXT
    ),
    "ticker_frames": dict(frame_id=_LONG, received_at=_TIMESTAMP, frame=_TEXT),
    "feed_subscriptions": dict(stream_name=_TEXT, subscribed_at=_TIMESTAMP),
}


def datetime_at(second: float) -> datetime:
    """Return the UTC datetime ``second`` seconds after START_EPOCH."""
    return datetime.fromtimestamp(START_EPOCH + second, UTC)


def format_time_at(second: float) -> str:
    return datetime_at(second).strftime("%Y-%m-%d %H:%M:%S")


def table(dataset: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = SCHEMAS[dataset]
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, dataset: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(dataset, rows))


def write_recordings(output_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write one Parquet file per dataset. Datasets missing from ``rows`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for dataset in SCHEMAS:
        pq.write_table(
            table(dataset, rows.get(dataset, [])), output_dir / f"{dataset}.parquet"
        )
    return str(output_dir)


def make_tick_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Build ticks with no ingestion delay from ``(symbol, seconds after START_EPOCH, price)``."""
    return [
        (symbol, price, START_EPOCH + second, format_time_at(second))
        for symbol, second, price in rows
    ]


def make_ticks_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "raw_ticks", make_tick_rows(rows))


def make_tick_json(
    symbol: str | None, second: int | None, price: float | None, **overrides
) -> str:
    timestamp = None if second is None else START_EPOCH + second
    tick = dict(
        symbol=symbol,
        price_usd=price,
        timestamp=timestamp,
        ingest_time=format_time_at(second or 0),
    )
    return json.dumps(tick | overrides)


def message(
    symbol: str | None, second: int | None, price: float | None, arrival: float
) -> tuple:
    """Build an ``(arrival, value)`` tick message. Both times are in seconds after START_EPOCH."""
    return arrival, make_tick_json(symbol, second, price).encode()


def make_frame_json(stream: str, second: int, price: str) -> str:
    return json.dumps(
        {"stream": stream, "data": {"E": (START_EPOCH + second) * 1000, "c": price}}
    )


def append_parquet_file(
    output_dir: Path, dataset: str, rows: Iterable[Sequence]
) -> None:
    """Write ``rows`` to a new Parquet file in ``output_dir`` using the schema of ``dataset``."""
    output_dir.mkdir(exist_ok=True)
    pq.write_table(
        table(dataset, rows), output_dir / f"{len(list(output_dir.iterdir()))}.parquet"
    )


def make_bronze_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Build bronze lines for a single topic partition, with three lines per file."""
    rows = [
        (f"file-{offset // 3}", 0, offset, line) for offset, line in enumerate(lines)
    ]
    return make_df(spark, "bronze_lines", rows)


def make_messages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build single-partition messages from ``(arrival in seconds after START_EPOCH, value)``."""
    messages = [
        (0, offset, datetime_at(arrival), value)
        for offset, (arrival, value) in enumerate(rows)
    ]
    return make_df(spark, "topic_messages", messages)


def make_replay(spark: SparkSession, *batches: Sequence[tuple]) -> Replay:
    """Build a Replay from batches of ``(arrival, value)`` tuples."""
    batch_ids = [batch_id for batch_id, batch in enumerate(batches) for _ in batch]
    messages_df = make_messages_df(spark, [row for batch in batches for row in batch])
    return Replay(messages_df, F.lit(batch_ids)[F.col("message_offset")])


def write_edge_case_recordings(output_dir: Path, seed: int = 1) -> str:
    """Write three days of skewed synthetic market data with many data quality issues.

    One symbol accounts for half the ticks. Ticks cluster at minute and day boundaries and include
    tied timestamps, stale prices and late arrivals. Malformed payloads are intentional.
    """
    rng = random.Random(seed)
    symbols = ["HOT"] * 6 + ["hot", "HOT ", "", 'Ü"\\', "\U0001f600", "～"]
    prices = dict.fromkeys(symbols, 100.0)
    ticks = []
    messages = []
    lines = []
    frames = []
    now = 0

    for i in range(3000):
        now += rng.choice([0, 0, 0, 1, 29, 30, 59, 60, 60, 299, 300, 301])
        now += -now % 300 if rng.random() < 0.1 else 0
        symbol = rng.choice(symbols)
        prices[symbol] *= rng.choice([1, 1, 1, 1, 1.004, 0.996, 1.01, 0.99])
        anomalous_prices = [
            None,
            0.0,
            -5.0,
            math.nan,
            math.inf,
            -math.inf,
            prices[symbol] * 9,
            1e-9,
        ]
        price = (
            rng.choice(anomalous_prices)
            if rng.random() < 0.05
            else round(prices[symbol], 3)
        )
        delay = rng.choice(
            [0] * 20 + [1, 59, 60, 61, 3600, 3601, -1, 200_000, START_EPOCH + now]
        )
        invalid_ingest_times = [
            None,
            "",
            "soon",
            "2024-02-30 10:00:00",
            "2024-1-1 1:1:1",
            "2024-01-01",
        ]
        tick = dict(
            symbol=None if rng.random() < 0.02 else symbol,
            price_usd=price,
            timestamp=None if rng.random() < 0.02 else START_EPOCH + now - delay,
            ingest_time=(
                rng.choice(invalid_ingest_times)
                if rng.random() < 0.05
                else format_time_at(now)
            ),
        )
        ticks += [tuple(tick.values())] * rng.choice([1] * 9 + [3])

        schema_drift = [
            {"symbol": 7},
            {"price_usd": "NaN"},
            {"timestamp": 1.0},
            {"Symbol": "x"},
        ]
        schema_drift += [
            {"a.b": [1]},
            {"a.b": None},
            {"`": {"symbol": "inner"}},
            {"ingest_time": True},
        ]
        payload = json.dumps(
            tick | (rng.choice(schema_drift) if rng.random() < 0.1 else {}),
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None] * 9 + [1]),
        )
        if rng.random() < 0.03:
            payload = rng.choice(
                [payload[:30], payload + "x", payload * 2, f"[{payload}]", "null", " "]
            )
        value = rng.choice(
            [None, b"", b"\xff" + payload.encode()] + [payload.encode()] * 150
        )
        partition = rng.choice([0, 0, 1, 2])
        offset = 49_000 + i
        messages.append((partition, offset, datetime_at(now), value))
        for copy_index in range(rng.choice([0, 1, 1, 1, 1, 2]) if i < 2000 else 0):
            line = payload.replace("\n", " ")[
                : rng.choice([9, 999, 999, 999, 999, 999])
            ]
            lines.append(
                (f"{partition}+{offset // 9}+{copy_index}", partition, offset, line)
            )

        data = {
            "E": rng.choice([(START_EPOCH + now) * 1000 + 999] * 9 + ["1", None]),
            "C": 1,
        }
        data["c"] = rng.choice([str(price)] * 6 + [price, f" {price} ", "1,5", ""])
        stream = rng.choice([f"{symbol}usdt@ticker"] * 9 + ["usdtx", "plain", 5])
        frame = {"stream": stream, "data": rng.choice([data] * 20 + [[data]])}
        payload = json.dumps(frame, separators=(",", ":"))[
            : rng.choice([999] * 30 + [20])
        ]
        frames.append((i, datetime_at(now + 0.9), payload))

    return write_recordings(
        output_dir,
        raw_ticks=ticks,
        topic_messages=messages[500:],
        bronze_lines=lines,
        ticker_frames=frames,
        feed_subscriptions=[
            ("hotusdt@ticker", None),
            ("hotusdt", datetime_at(1)),
            ("mute", None),
        ],
    )
