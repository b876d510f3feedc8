"""Jobs that quarantine invalid records with a rejection reason, so producers can be fixed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.operators.audit import with_outcome_shares
from ticklake.operators.cleanse import cleansing_outcome
from ticklake.operators.ingest import parse_lines, get_rejected_frames
from ticklake.sources.lake import replace_table


def quarantine_frames(frames: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table with invalid ``frames`` and rejection reasons; return it."""
    return replace_table(get_rejected_frames(frames), path)


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table with the bronze ``lines`` rejected by cleansing.

    Returns the count and share of each outcome per partition. The ``kept`` count is computed as
    total minus rejected, to avoid parsing the lines again.
    """
    classified_df = parse_lines(lines).select(
        *lines.columns, cleansing_outcome().alias("outcome")
    )
    rejected_df = replace_table(classified_df.filter(F.col("outcome") != "kept"), path)

    def to_count_deltas(df: DataFrame, outcome: Column, delta: int) -> DataFrame:
        return df.select(
            "partition_id", outcome.alias("outcome"), F.lit(delta).alias("lines")
        )

    counts_df = (
        to_count_deltas(lines, F.lit("kept"), 1)
        .union(to_count_deltas(rejected_df, F.lit("kept"), -1))
        .union(to_count_deltas(rejected_df, F.col("outcome"), 1))
        .groupBy("partition_id", "outcome")
        .agg(F.sum("lines").alias("line_count"))
    )
    return with_outcome_shares(counts_df.filter(F.col("line_count") > 0))
