"""Schemas of the datasets ingested into the lake."""

TICK_FIELDS = ("symbol", "price_usd", "timestamp", "ingest_time")

TICK_SCHEMA = "symbol string, price_usd double, timestamp bigint, ingest_time string"
SILVER_SCHEMA = f"{TICK_SCHEMA}, event_time timestamp"
FRAME_SCHEMA = "frame_id bigint, received_at timestamp, frame string"
MESSAGE_SCHEMA = (
    "partition_id bigint, message_offset bigint, appended_at timestamp, value binary"
)
BRONZE_LINE_SCHEMA = (
    "file_path string, partition_id bigint, message_offset bigint, line string"
)
SUBSCRIPTION_SCHEMA = "stream_name string, subscribed_at timestamp"

# Key columns that identify a message in both the topic and bronze.
MESSAGE_KEY = ["partition_id", "message_offset"]
