"""Track which topic offsets are present using 64-bit bitmaps.

Adjacent messages are stored in the same files, so map-side aggregation packs them before the
shuffle, which then moves one row instead of 64.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.operators.timeline import Timeline
from ticklake.schemas import MESSAGE_KEY
from ticklake.workspace import materialize

# Messages ordered by offset within each topic partition.
OFFSET_TIMELINE = Timeline(
    "message_offset", keys=("partition_id",), block_length=50_000
)

_WORD_BITS = 64


def build_offset_bitmaps(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the offset bitmap ``bits`` and any ``aggregates`` per partition and ``word_start``."""
    bits = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit_index())
    ).alias("bits")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return df.groupBy("partition_id", _word_start()).agg(bits, *agg_exprs)


def find_missing_messages(messages: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the ``messages`` whose offsets are not set in ``bitmaps``."""
    join_keys = ["partition_id", "word_start"]
    joined = messages.select("*", _word_start()).join(bitmaps, join_keys, "left")
    return joined.filter(~F.getbit("bits", _bit_index()).eqNullSafe(1)).select(
        *messages.columns
    )


def find_offset_gaps(lines: DataFrame) -> DataFrame:
    """Return the missing ranges between landed offsets, with the file preceding each gap."""
    bits = F.col("bits")
    run_starts = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    run_ends = bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bits, 1)))
    runs = F.arrays_zip(
        _offsets(run_starts).alias("message_offset"), _offsets(run_ends).alias("end")
    )
    contiguous_ranges = build_offset_bitmaps(lines).select(
        "partition_id", F.inline(runs)
    )

    previous_end = F.col("lower")
    next_start = F.col("message_offset")
    gaps = (
        OFFSET_TIMELINE.with_previous(contiguous_ranges, lower="end")
        .filter(next_start - previous_end > 1)
        .select(
            "partition_id",
            previous_end.alias("message_offset"),
            (previous_end + 1).alias("first_missing"),
            (next_start - 1).alias("last_missing"),
            (next_start - previous_end - 1).alias("missing_count"),
        )
    )
    return (
        lines.join(materialize(gaps, "gaps"), MESSAGE_KEY)
        .groupBy("partition_id", "first_missing", "last_missing", "missing_count")
        .agg(F.min("file_path").alias("file_before"))
    )


def _bit_index() -> Column:
    return F.pmod("message_offset", F.lit(_WORD_BITS)).cast("int")


def _word_start() -> Column:
    return (F.col("message_offset") - _bit_index()).alias("word_start")


def _offsets(bits: Column) -> Column:
    """Decode the set ``bits`` of a word into offsets. Usually only one bit is set."""
    highest_bit = F.length(F.bin(bits)) - 1
    indices = F.sequence(
        F.when(F.bit_count(bits) == 1, highest_bit).otherwise(0), highest_bit
    )
    set_indices = F.filter(indices, lambda index: F.getbit(bits, index) == 1)
    return F.transform(set_indices, lambda index: F.col("word_start") + index)
