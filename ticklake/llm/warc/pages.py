"""Archive web pages as WARC records, deduplicating large payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.frames import with_group_totals
from ticklake.llm.warc.source import read_warc, write_warc

# WARC 1.1 profile URI for revisit records with an identical payload digest.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_READ_COLUMNS = [
    "record_type",
    "target_uri",
    "payload_digest",
    "headers",
    "http_headers",
    "payload",
]


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    **options,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is
    written as a response, and its duplicates as revisits that refer to it. Records are dated
    ``captured_at``, which defaults to now. ``options`` are passed to :func:`write_warc`.

    A null ``html`` is treated as empty, and a null ``url`` or ID omits the corresponding header.
    Null IDs sort lowest. Rows tied for the largest ID are all written as responses. Other columns
    are ignored, and an empty DataFrame produces an empty directory.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    salt_key = F.struct("page_id", "url")
    df = with_group_totals(
        df, ["content"], salt_key, {"holder": F.col("page_id")}, F.max
    )

    size = F.length("payload")
    is_revisit = (size >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(
        F.col("holder")
    )
    headers = {
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("holder")),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
    }
    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": size,
    }
    date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    warc_records = df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _build_record_id("page_id").alias("record_id"),
        F.lit(f"{date:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.make_valid_utf8("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
        F.when(is_revisit, _build_record_id("holder")).alias("refers_to"),
        _build_string_map(headers).alias("headers"),
        F.lit(200).alias("http_status"),
        _build_string_map(http_headers).alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(warc_records, path, **options)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`archive_pages` as one row per page.

    ``payload`` is null for revisits. ``payload_bytes`` and ``payload_digest`` are computed from the
    payload for responses and taken from the headers for revisits. ``refers_to`` is the ID of the
    page that a revisit points to.
    """

    def read_records(
        record_type: str, size: Column, digest: Column, payload: Column
    ) -> DataFrame:
        return (
            read_warc(spark, path, _READ_COLUMNS)
            .filter(F.col("record_type") == record_type)
            .select(
                F.col("headers")["page-id"].cast("long").alias("page_id"),
                F.col("target_uri").alias("url"),
                size.cast("long").alias("payload_bytes"),
                digest.alias("payload_digest"),
                "record_type",
                F.col("headers")["refers-to-page-id"].cast("long").alias("refers_to"),
                payload.alias("payload"),
            )
        )

    responses = read_records(
        "response", F.length("payload"), F.sha1("payload"), F.col("payload")
    )
    size_and_digest = F.col("http_headers")["content-length"], F.substring_index(
        "payload_digest", ":", -1
    )
    return responses.union(read_records("revisit", *size_and_digest, F.lit(None)))


def _build_record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page ID and payload hash.

    The ID is deterministic so that a revisit can derive the ID of the response it refers to.
    """
    digest = F.md5(
        F.concat_ws(":", F.col(page_id_col).cast("string"), F.hex("content"))
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_string_map(entries: dict[str, Column]) -> Column:
    values = (value.cast("string") for value in entries.values())
    return F.map_from_arrays(F.lit(list(entries)), F.array(*values))
