"""Map-side deduplication to reduce skew before stateful operators.

Spark combines rows before the shuffle only for aggregations, and does not allow an aggregation
before other keyed stateful operators. Without this step, all rows of a hot key would go to a
single task.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# By default an Arrow batch has 10,000 rows.
_MAX_BUFFERED_BATCHES = 50
_MAX_RETAINED_ROWS = 500_000


def deduplicate_within_partitions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate each partition on ``keys``, keeping the last row by ``order``.

    A task flushes its retained rows early only if they exceed ``_MAX_RETAINED_ROWS``. The output
    can still contain duplicate keys, so the downstream operator must complete the deduplication.
    """
    sort_keys = [(name, "ascending") for name in order]

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        retained_batches: list[pa.RecordBatch] = []
        while new_batches := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            sorted_table = (
                pa.Table.from_batches(retained_batches + new_batches)
                .combine_chunks()
                .sort_by(sort_keys)
            )
            indexed_table = sorted_table.append_column(
                "_row", pa.array(np.arange(len(sorted_table)))
            )
            last_indices = indexed_table.group_by(keys, use_threads=False).aggregate(
                [("_row", "max")]
            )
            retained_batches = sorted_table.take(last_indices["_row_max"]).to_batches()
            if len(last_indices) > _MAX_RETAINED_ROWS:
                yield from retained_batches
                retained_batches = []
        yield from retained_batches

    return df.mapInArrow(deduplicate_partition, df.schema)
