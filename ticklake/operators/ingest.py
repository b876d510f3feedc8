"""Parse exchange frames into ticks, and convert between ticks, topic messages and bronze lines.

Every function supports both batch and streaming DataFrames, and none triggers a shuffle.

Nearly all payloads use their producer's canonical layout. A regex detects those, and a fast path
extracts their values as substrings at half the cost. All others fall back to the JSON parser.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions import json_objects as J
from ticklake.functions.clock import format_utc_timestamp, event_time
from ticklake.functions.once import with_pushdown_barrier
from ticklake.functions.prices import DEFAULT_QUOTE_CURRENCY, feed_symbol, is_finite
from ticklake.schemas import TICK_FIELDS

# The patterns accept only ASCII without escapes, so any match is valid JSON and UTF-8.
# Java also matches an explicit character class much faster than a negated one.
_PLAIN_STRING_PATTERN = r'"[\w.@]*"'
_DATETIME_STRING_PATTERN = r'"[0123456789 :-]*"'
_INTEGER_PATTERN = r"(?:[1-9]\d*|0)"
_NUMBER_PATTERN = rf"-?{_INTEGER_PATTERN}(?:\.\d+)?(?:[eE][+-]?\d+)?"
_CANONICAL_TICK_PATTERN = (
    rf'^\{{"symbol": ?{_PLAIN_STRING_PATTERN}, ?"price_usd": ?{_NUMBER_PATTERN},'
    rf' ?"timestamp": ?{_INTEGER_PATTERN}, ?"ingest_time": ?{_DATETIME_STRING_PATTERN}\}}\z'
)

# In the exchange's ticker format, ``E`` is the time in milliseconds and ``c`` the last price.
_UNUSED_FIELD_PATTERN = rf'"(?![Ec])\w":(?:{_PLAIN_STRING_PATTERN}|{_NUMBER_PATTERN})'
_CANONICAL_FRAME_PATTERN = (
    rf'^\{{"stream":{_PLAIN_STRING_PATTERN},"data":\{{(?:{_UNUSED_FIELD_PATTERN},){{0,30}}+"E":{_INTEGER_PATTERN},'
    rf'(?:{_UNUSED_FIELD_PATTERN},){{0,30}}+"c":"{_NUMBER_PATTERN}"(?:,{_UNUSED_FIELD_PATTERN}){{0,30}}+\}}\}}\z'
)


def extract_frames(messages: DataFrame) -> DataFrame:
    """Extract raw exchange frames and their arrival times from topic messages."""
    return messages.select(
        F.col("appended_at").alias("received_at"), message_text().alias("frame")
    )


def normalize_frames(
    frames: DataFrame, quote: str = DEFAULT_QUOTE_CURRENCY
) -> DataFrame:
    """Convert each valid ``frame`` to a tick.

    The ingest time is ``received_at``, or the current time if the frames have no such column.
    """
    received_at = (
        F.col("received_at")
        if "received_at" in frames.columns
        else F.current_timestamp()
    )
    valid_frames = _validate_frames(frames).filter(F.col("reason").isNull())
    return valid_frames.select(
        feed_symbol("stream", quote).alias("symbol"),
        "price_usd",
        F.expr("event_millis div 1000").alias("timestamp"),
        format_utc_timestamp(received_at).alias("ingest_time"),
    )


def get_rejected_frames(frames: DataFrame) -> DataFrame:
    """Return the frames :func:`normalize_frames` drops, each with its first failure ``reason``."""
    rejected_frames = _validate_frames(frames).filter(F.col("reason").isNotNull())
    return rejected_frames.select(*frames.columns, "reason")


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Serialize each tick to a message ``value`` containing a UTF-8 JSON object."""
    json_text = F.to_json(F.struct(*TICK_FIELDS), {"ignoreNullFields": "false"})
    # Spark quotes NaN and Infinity, but consumers treat a quoted price as missing.
    unquoted = F.regexp_replace(
        json_text, '"price_usd":"(NaN|-?Infinity)"', '"price_usd":$1'
    )
    value = F.when(is_finite(F.col("price_usd")), json_text).otherwise(unquoted)
    return ticks.select(value.cast("binary").alias("value"))


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Replace each message's ``value`` with the tick fields and ``event_time``.

    No message is dropped: missing or mistyped fields are null, and malformed values give all nulls.
    """
    ticks = _with_tick_fields(messages, F.col("value").cast("string"))
    return ticks.drop("value", "is_object").withColumn("event_time", event_time())


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the tick fields of each ``line``, and an ``is_object`` flag for valid JSON objects."""
    return _with_tick_fields(lines, F.col("line"))


def message_text() -> Column:
    """Decode a message's ``value`` as text; return null if it is null, empty or invalid UTF-8."""
    return F.when(
        F.length("value") > 0, F.try_validate_utf8(F.col("value").cast("string"))
    )


def bronze_line() -> Column:
    """Format a message as a single bronze line; return null if it has no valid text."""
    text = F.replace(message_text(), F.lit("\r"), F.lit(" "))
    return F.replace(text, F.lit("\n"), F.lit(" "))


def to_bronze_lines(messages: DataFrame) -> DataFrame:
    """Replace ``value`` with its bronze ``line``, JSON or not. Drop messages without text."""
    text_messages = messages.filter(message_text().isNotNull())
    return text_messages.withColumn("line", bronze_line()).drop("value")


def is_canonical_tick(text: Column) -> Column:
    """Check whether ``text`` exactly matches the producer's canonical tick layout."""
    return text.rlike(_CANONICAL_TICK_PATTERN)


def explode_json_fields(lines: DataFrame) -> DataFrame:
    """Explode JSON object lines into one row per top-level ``field_name`` and ``json_type``."""

    def build_field(name: Column, json_type: Column) -> Column:
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    def build_canonical_fields(price_type: str) -> Column:
        field_types = zip(TICK_FIELDS, ["string", price_type, "integer", "string"])
        return F.array(
            *(
                build_field(F.lit(name), F.lit(json_type))
                for name, json_type in field_types
            )
        )

    line = F.col("line")
    is_canonical = F.col("_usual")
    is_float = _substring_between(line, '"price_usd":', ",").rlike("[.eE]")
    canonical_fields = F.when(is_float, build_canonical_fields("float")).otherwise(
        build_canonical_fields("integer")
    )
    members = J.members(F.col("_object"))
    parsed_fields = F.transform(
        members, lambda member: build_field(member["key"], J.json_type(member["token"]))
    )
    return (
        lines.withColumn("_usual", is_canonical_tick(line))
        .transform(J.with_json_object, "_object", F.when(~is_canonical, line))
        .withColumn(
            "_fields", F.when(is_canonical, canonical_fields).otherwise(parsed_fields)
        )
        .select(*lines.columns, F.inline_outer("_fields"))
        .filter(F.col("field_name").isNotNull())
    )


def _with_tick_fields(df: DataFrame, payload: Column) -> DataFrame:
    text, tick = F.col("_text"), F.col("_tick")
    fast_path_fields = {
        "symbol": _extract_first_value(text),
        "price_usd": _substring_between(text, '"price_usd":', ",").try_cast("double"),
        "timestamp": _substring_between(text, '"timestamp":', ",").try_cast("bigint"),
        "ingest_time": F.substring_index(F.substring_index(text, '"', -2), '"', 1),
        "is_object": F.lit(True),
    }
    parsed_fields = {
        "symbol": J.as_text(J.get_member(tick, "symbol")),
        "price_usd": J.as_number(J.get_member(tick, "price_usd")),
        "timestamp": J.as_integer(J.get_member(tick, "timestamp")),
        "ingest_time": J.as_text(J.get_member(tick, "ingest_time")),
        "is_object": tick.isNotNull(),
    }
    non_canonical_text = F.when(~F.col("_usual"), F.try_validate_utf8(text))
    return (
        df.withColumn("_text", payload)
        .withColumn("_usual", is_canonical_tick(text))
        .transform(J.with_json_object, "_tick", non_canonical_text, TICK_FIELDS)
        .select(*df.columns, _select_fields_by_layout(fast_path_fields, parsed_fields))
    )


def _validate_frames(frames: DataFrame) -> DataFrame:
    """Add each frame's stream name, price, event time and rejection ``reason`` (null if valid)."""
    text, is_canonical, frame, data = (
        F.col(name) for name in ("frame", "_usual", "_frame", "_data")
    )
    fast_path_fields = {
        "stream": _extract_first_value(text),
        "price_usd": _substring_between(text, '"c":"', '"').try_cast("double"),
        "event_millis": _substring_between(text, '"E":', ",").try_cast("bigint"),
        "is_object": F.lit(True),
        "has_data": F.lit(True),
    }
    parsed_fields = {
        "stream": J.as_text(J.get_member(frame, "stream")),
        "price_usd": J.as_numeric(J.get_member(data, "c")),
        "event_millis": J.as_integer(J.get_member(data, "E")),
        "is_object": frame.isNotNull(),
        "has_data": data.isNotNull(),
    }
    reason = (
        F.when(~F.col("is_object"), "not_json")
        .when(F.col("stream").isNull(), "no_stream")
        .when(~F.col("has_data"), "no_data")
        .when(F.col("price_usd").isNull(), "bad_price")
        .when(F.col("event_millis").isNull(), "bad_time")
    )
    return (
        frames.withColumn("_usual", text.rlike(_CANONICAL_FRAME_PATTERN))
        .transform(
            J.with_json_object,
            "_frame",
            F.when(~is_canonical, text),
            ["stream", "data"],
        )
        .withColumn("_data", J.as_object(J.get_member(frame, "data"), ["c", "E"]))
        .select(
            *frames.columns, _select_fields_by_layout(fast_path_fields, parsed_fields)
        )
        .withColumn("reason", reason)
    )


def _select_fields_by_layout(
    fast_path_fields: Mapping[str, Column], parsed_fields: Mapping[str, Column]
) -> Column:
    """Select ``fast_path_fields`` for canonical payloads and ``parsed_fields`` otherwise."""
    is_canonical = F.col("_usual")
    fields = {
        name: F.when(is_canonical, fast_path_fields[name]).otherwise(
            parsed_fields[name]
        )
        for name in parsed_fields
    }
    return with_pushdown_barrier(fields)


def _substring_between(text: Column, prefix: str, suffix: str) -> Column:
    """Return the part of ``text`` between the last ``prefix`` and the next ``suffix``."""
    return F.substring_index(F.substring_index(text, prefix, -1), suffix, 1)


def _extract_first_value(text: Column) -> Column:
    """Extract the first field's string value, between the third and fourth double quotes."""
    return F.substring_index(F.substring_index(text, '"', 4), '"', -1)
