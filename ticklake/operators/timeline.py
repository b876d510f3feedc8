"""Exact window functions over long series, without processing a whole series in one task.

A window partitioned by symbol alone would sort that symbol's entire history in one task. Instead,
each series is split into blocks, and windows are partitioned by block. State needed from
neighbouring blocks is added as a few *context rows*, which are dropped after evaluation. Only the
block summaries, one row each, are ever sorted across a whole series.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticklake.functions.clock import DAY, floor_to
from ticklake.operators.spreading import repartition_by_size

Reducer = Callable[[Column | str], Column]
WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]

BLOCK_COLUMN = "_block"
_IS_CONTEXT_COLUMN = "_is_context"


@dataclass(frozen=True)
class Timeline:
    """One series per value of ``keys``, ordered by the integer column ``position``.

    A ``dense`` timeline has nearly one row per tick, so it is repartitioned by input size.
    """

    position: str
    keys: tuple[str, ...] = ("symbol",)
    block_length: int = DAY
    dense: bool = False

    def in_blocks(self, rows: DataFrame) -> DataFrame:
        """Add the block column, which holds the start position of each row's block."""
        return rows.withColumn(BLOCK_COLUMN, floor_to(self.position, self.block_length))

    def by_block(self, blocked_df: DataFrame) -> DataFrame:
        """If dense, repartition by the block column and keys for :meth:`within_block` windows."""
        return (
            repartition_by_size(blocked_df, BLOCK_COLUMN, *self.keys)
            if self.dense
            else blocked_df
        )

    def within_block(self) -> WindowSpec:
        """Return a window partitioned by block and keys, ordered by position."""
        return Window.partitionBy(BLOCK_COLUMN, *self.keys).orderBy(self.position)

    def with_previous(self, rows: DataFrame, **sources: str) -> DataFrame:
        """For each ``name=source``, add the previous row's ``source``, regardless of gaps.

        Positions must be unique within a series.
        """
        non_key_cols = [name for name in rows.columns if name not in self.keys]
        blocked_df = self.in_blocks(rows)
        last_rows = self._summarize(
            blocked_df, **{name: F.max_by(name, self.position) for name in non_key_cols}
        )
        return self._evaluate(
            blocked_df,
            last_rows.withColumns(
                {name: F.lag(name).over(self._across_blocks()) for name in non_key_cols}
            ),
            lambda window: {
                name: F.lag(source).over(window) for name, source in sources.items()
            },
        )

    def with_earlier(
        self, rows: DataFrame, **aggregates: tuple[Reducer, Column]
    ) -> DataFrame:
        """For each ``name=(reducer, value)``, add ``value`` aggregated over all earlier positions.

        The reducer must be ``sum``, ``product``, ``min`` or ``max``. Rows at the same position are
        excluded from each other's frame, and the result is null at a series' first position.
        """
        blocked_df = self.in_blocks(rows).withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )
        agg_exprs = {name: reducer(name) for name, (reducer, _) in aggregates.items()}

        def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
            preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)
            return {
                name: expr.over(preceding_window) for name, expr in agg_exprs.items()
            }

        context = (
            self._summarize(blocked_df, **agg_exprs)
            .withColumns(aggregate_preceding(self._across_blocks()))
            .withColumn(self.position, F.col(BLOCK_COLUMN) - 1)
        )
        return self._evaluate(blocked_df, context, aggregate_preceding)

    def with_recent(
        self, rows: DataFrame, value_col: str, length: int, output_col: str
    ) -> DataFrame:
        """Add ``output_col``: the last ``length`` values through the current row, oldest first.

        Rows near the start of a series get a shorter array.
        """

        def take_latest(items: Column) -> Column:
            return F.slice(F.sort_array(items, asc=False), 1, length - 1)

        blocked_df = self.in_blocks(rows)
        tails = self._summarize(
            blocked_df,
            tail=take_latest(F.collect_list(F.struct(self.position, value_col))),
        )
        previous_tails = F.collect_list("tail").over(
            self._across_blocks().rowsBetween(-length, -1)
        )
        context = tails.withColumn("tail", take_latest(F.flatten(previous_tails)))
        return self._evaluate(
            blocked_df,
            context.select(BLOCK_COLUMN, *self.keys, F.inline("tail")),
            lambda window: {
                output_col: F.collect_list(value_col).over(
                    window.rowsBetween(1 - length, 0)
                )
            },
        )

    def with_nearby(
        self,
        rows: DataFrame,
        build_columns: WindowColumns,
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add window columns with a maximum lookback of ``before`` and lookahead of ``after``.

        Rows near a block boundary are replicated to the adjacent block, so one pass is enough. The
        window may contain rows outside these bounds, which the caller must ignore.
        """
        position = F.col(self.position)
        blocks = F.sequence(
            floor_to(position - after, self.block_length),
            floor_to(position + before, self.block_length),
            F.lit(self.block_length),
        )
        return (
            self.by_block(rows.withColumn(BLOCK_COLUMN, F.explode(blocks)))
            .withColumns(dict(build_columns(self.within_block())))
            .filter(F.col(BLOCK_COLUMN) == floor_to(position, self.block_length))
            .drop(BLOCK_COLUMN)
        )

    def with_decayed_sums(
        self, rows: DataFrame, **sums: tuple[Column, float]
    ) -> DataFrame:
        """For each ``name=(value, decay)``, add the decayed sum ``s = decay * s + value``.

        Within a block this is a running sum of values scaled by powers of ``decay``, so blocks
        must be short enough for ``decay ** rows`` to stay well inside the range of a double.
        """
        step, step_count = F.col("_step"), F.count("*")
        blocked_df = self.in_blocks(rows).withColumn(
            "_step", F.row_number().over(self.within_block())
        )
        scaled = blocked_df.withColumns(
            {name: value / F.pow(decay, step) for name, (value, decay) in sums.items()}
        )
        decays = {name: decay for name, (_, decay) in sums.items()}
        summaries = self._summarize(
            scaled, _steps=step_count, **{name: F.sum(name) for name in sums}
        )

        def build_decayed_sums(window: WindowSpec) -> dict[str, Column]:
            running_window = window.rowsBetween(Window.unboundedPreceding, 0)
            return {
                name: F.sum(name).over(running_window) * F.pow(decay, step)
                for name, decay in decays.items()
            }

        return self._evaluate(
            scaled, self._opening_sums(summaries, decays), build_decayed_sums
        ).drop("_step")

    def _opening_sums(
        self, summaries: DataFrame, decays: Mapping[str, float]
    ) -> DataFrame:
        """Compute each block's initial decayed sums by folding over the block summaries."""

        def append_closing_sums(acc: Column, block: Column) -> Column:
            opening = F.element_at(acc, -1)
            closing = [
                ((opening[name] + block[name]) * F.pow(decay, block["_steps"])).alias(
                    name
                )
                for name, decay in decays.items()
            ]
            return F.array_append(acc, F.struct(*closing))

        initial = F.array(F.struct(*(F.lit(0.0).alias(name) for name in decays)))
        series = summaries.groupBy(*self.keys).agg(
            F.sort_array(
                F.collect_list(F.struct(BLOCK_COLUMN, "_steps", *decays))
            ).alias("block")
        )
        folded = series.withColumn(
            "opening", F.aggregate("block", initial, append_closing_sums)
        )
        return (
            folded.select(*self.keys, F.inline(F.arrays_zip("block", "opening")))
            .filter(F.col("block").isNotNull())
            .select(*self.keys, f"block.{BLOCK_COLUMN}", "opening.*")
        )

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)

    def _summarize(self, blocked_df: DataFrame, **aggregates: Column) -> DataFrame:
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return blocked_df.groupBy(BLOCK_COLUMN, *self.keys).agg(*agg_exprs)

    def _evaluate(
        self, blocked_df: DataFrame, context: DataFrame, build_columns: WindowColumns
    ) -> DataFrame:
        combined = blocked_df.withColumn(_IS_CONTEXT_COLUMN, F.lit(False)).unionByName(
            context.withColumn(_IS_CONTEXT_COLUMN, F.lit(True)),
            allowMissingColumns=True,
        )
        evaluated = self.by_block(combined).withColumns(
            dict(build_columns(self.within_block()))
        )
        return evaluated.filter(~F.col(_IS_CONTEXT_COLUMN)).drop(
            BLOCK_COLUMN, _IS_CONTEXT_COLUMN
        )
