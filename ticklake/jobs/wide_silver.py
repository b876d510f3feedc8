"""Wide silver table that handles schema drift by keeping extra fields added by producers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ticklake.operators.cleanse import cleanse_ticks
from ticklake.operators.ingest import (
    is_canonical_tick,
    explode_json_fields,
    parse_lines,
)
from ticklake.schemas import TICK_FIELDS
from ticklake.session import configured
from ticklake.sources.lake import replace_table
from ticklake.workspace import materialize

_SILVER_COLUMNS = (*TICK_FIELDS, "event_time")


def discover_extra_fields(lines: DataFrame) -> list[str]:
    """Return the sorted top-level bronze keys not in the silver schema. Each becomes a column."""
    field_names_df = explode_json_fields(
        lines.filter(~is_canonical_tick(F.col("line")))
    ).select("field_name")
    extra_field_rows = (
        field_names_df.filter(~F.col("field_name").isin(*_SILVER_COLUMNS))
        .distinct()
        .collect()
    )
    return sorted(row["field_name"] for row in extra_field_rows)


def rebuild_wide_silver(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite silver, including extra fields; return non-null counts (``filled_rows``) by column.

    Extra columns are strings, with non-string values stored as JSON, so mixed-type fields lose no
    data. Reading back keys that differ only in case requires ``spark.sql.caseSensitive``.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in discover_extra_fields(lines)]
    )
    non_canonical_line = F.when(~is_canonical_tick(F.col("line")), F.col("line"))
    # The parser reserves a corrupt record column, so use a name that no extra field can have.
    extras = F.from_json(
        non_canonical_line, schema, {"columnNameOfCorruptRecord": "event_time"}
    )
    with configured(lines.sparkSession, {"spark.sql.caseSensitive": "true"}):
        silver_df = cleanse_ticks(parse_lines(lines.withColumn("extras", extras)))
        stored_df = replace_table(silver_df.select(*_SILVER_COLUMNS, "extras.*"), path)
        return materialize(_count_filled_rows(stored_df), "filled-rows")


def _count_filled_rows(df: DataFrame) -> DataFrame:
    # Keys can contain dots and backticks, so reference columns by position.
    positional_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    counts = [
        F.struct(F.lit(name).alias("column_name"), F.count(column).alias("filled_rows"))
        for name, column in zip(df.columns, positional_df.columns)
    ]
    return positional_df.agg(F.array(*counts).alias("counts")).select(
        F.inline("counts")
    )
