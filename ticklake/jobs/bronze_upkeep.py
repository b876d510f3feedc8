"""Bronze import, backfill and compaction jobs. All require a bronze table that stores offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import floor_to
from ticklake.operators.ingest import to_bronze_lines
from ticklake.operators.offsets import find_missing_messages, build_offset_bitmaps
from ticklake.schemas import MESSAGE_KEY
from ticklake.sources.bronze import to_bronze_rows
from ticklake.sources.lake import LakeTable
from ticklake.workspace import materialize


def import_lines(bronze: LakeTable, lines: DataFrame) -> DataFrame:
    """Idempotently append the ``lines`` whose offsets are missing from bronze, and return them."""
    bronze.recover()
    bitmaps_df = materialize(build_offset_bitmaps(bronze.read()), "landed")
    return bronze.append(
        bronze.clustered(to_bronze_rows(find_missing_messages(lines, bitmaps_df)))
    )


def backfill_missing_messages(bronze: LakeTable, messages: DataFrame) -> DataFrame:
    """Append the ``messages`` that are missing from bronze, and return the appended lines.

    The ``reason`` is ``hole`` if the partition already had a higher offset, otherwise ``tail``.
    """
    bronze.recover()
    bitmaps_df = materialize(
        build_offset_bitmaps(bronze.read(), last=F.max("message_offset")), "landed"
    )
    appended_df = bronze.append(
        to_bronze_rows(to_bronze_lines(find_missing_messages(messages, bitmaps_df)))
    )
    max_offsets_df = materialize(
        bitmaps_df.groupBy("partition_id").agg(F.max("last").alias("last")), "ends"
    )
    reason = F.when(F.col("message_offset") < F.col("last"), "hole").otherwise("tail")
    joined_df = appended_df.join(max_offsets_df, "partition_id", "left")
    return joined_df.select(*MESSAGE_KEY, "line", reason.alias("reason"))


def compact(bronze: LakeTable, offset_bucket_size: int = 250_000) -> None:
    """Compact bronze into a few large files, deduplicated by message and sorted by offset.

    The longest line is kept for each message, since a duplicate that differs is usually truncated.
    The staged files are swapped in only after they are read back and their counts are verified.
    """
    old_files, lines = bronze.files(), bronze.read()
    longest_line = F.max(F.struct(F.length("line"), "line"))["line"]
    deduplicated_df = (
        lines.groupBy("message_offset", "partition_id")
        .agg(longest_line.alias("line"), F.sum("copies").alias("copies"))
        .repartition("partition_id", floor_to("message_offset", offset_bucket_size))
        .sortWithinPartitions(*MESSAGE_KEY)
    )
    staged_files = bronze.stage(deduplicated_df)

    bitmaps_df = build_offset_bitmaps(lines, copies=F.sum("copies"))
    counts_before = _count_messages_by_partition(
        bitmaps_df.withColumn("messages", F.bit_count("bits"))
    )
    counts_after = _count_messages_by_partition(
        bronze.read_staged(staged_files).withColumn("messages", F.lit(1))
    )
    if counts_before != counts_after:
        raise RuntimeError(
            f"Compaction would change bronze from {counts_before} to {counts_after}"
        )
    bronze.swap(staged_files, old_files)


def _count_messages_by_partition(df: DataFrame) -> dict[int, tuple[int, int]]:
    """Return the message count and total copy count for each topic partition."""
    counts_df = df.groupBy("partition_id").sum("messages", "copies")
    return {
        partition: (messages, copies)
        for partition, messages, copies in counts_df.collect()
    }
