"""Nightly rebuild of silver and gold, with a restatement report for the published summary."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import ingest_date
from ticklake.jobs.medallion import read_silver
from ticklake.operators.cleanse import cleanse_ticks
from ticklake.operators.ingest import parse_lines
from ticklake.operators.summaries import compute_daily_stats
from ticklake.schemas import TICK_FIELDS
from ticklake.sources.lake import ReplaceableTable, replace_table
from ticklake.workspace import materialize

SUMMARY_SCHEMA = (
    "date string, symbol string, high_price double, low_price double, avg_price double,"
    " tick_count bigint"
)

# Tolerance, relative to the smaller average, for floating-point error due to summation order.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NightlyJob:
    """Rebuilds silver (partitioned by ingest date), the daily ``summary`` and the latest report."""

    silver_path: str
    summary: ReplaceableTable
    report_path: str

    def run(self, lines: DataFrame) -> DataFrame:
        """Rebuild silver and the summary from all bronze ``lines``, and return the stored report.

        The report is written before the summary is overwritten, so if a run fails between the two
        writes, the next run reports the same changes.
        """
        ticks = cleanse_ticks(parse_lines(lines).select(*TICK_FIELDS))
        dated_df = ticks.withColumn("date", ingest_date()).hint("rebalance", "date")
        replace_table(dated_df, self.silver_path, partition_by="date")
        silver_df = read_silver(lines.sparkSession, self.silver_path)
        daily_stats_df = materialize(
            compute_daily_stats(silver_df, ingest_date()), "nightly-figures"
        )
        restatements_df = compute_restatements(self.summary.read(), daily_stats_df)
        report_df = replace_table(restatements_df, self.report_path, inputs=[silver_df])
        self.summary.replace(daily_stats_df)
        return report_df


def compute_restatements(published_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Compare old and new tick counts and averages for each date and symbol in either summary.

    The ``outcome`` is ``added``, ``removed``, ``restated`` or ``unchanged``. Null dates compare
    equal, as do infinite averages.
    """
    columns = ["date", "symbol", "tick_count", "avg_price"]
    old_df = published_df.select(*columns).toDF(
        "date", "symbol", "old_ticks", "old_avg"
    )
    new_df = rebuilt_df.select(*columns).toDF("date", "symbol", "new_ticks", "new_avg")
    combined_df = old_df.unionByName(new_df, allowMissingColumns=True)
    aggregates = [F.max(name).alias(name) for name in combined_df.columns[2:]]
    comparison_df = combined_df.groupBy("date", "symbol").agg(*aggregates)
    min_avg = F.least("old_avg", "new_avg")
    max_avg = F.greatest("old_avg", "new_avg")
    avg_changed = (max_avg > min_avg) & (max_avg - min_avg > _TOLERANCE * min_avg)
    outcome = (
        F.when(F.isnull("old_ticks"), "added")
        .when(F.isnull("new_ticks"), "removed")
        .when((F.col("old_ticks") != F.col("new_ticks")) | avg_changed, "restated")
        .otherwise("unchanged")
    )
    return comparison_df.withColumn("outcome", outcome).fillna(
        0, ["old_ticks", "new_ticks"]
    )
