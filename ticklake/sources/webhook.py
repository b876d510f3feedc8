"""Post rows to a webhook from the executors."""

import logging
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

# Takes the URL, body, headers and timeout; returns the status code and response text.
Transport = Callable[[str, bytes, dict[str, str], float], tuple[int, str]]

RECEIPT_SCHEMA = "outcome string, status int, response string"


def http_post(
    url: str, body: bytes, headers: dict[str, str], timeout: float
) -> tuple[int, str]:
    """Send an HTTP POST request and return the status code and response text."""
    request = urllib.request.Request(url, data=body, headers=headers, method="POST")
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


def echo(
    url: str, body: bytes, headers: dict[str, str], timeout: float
) -> tuple[int, str]:
    """Return status 200 and the request body without opening a connection, for dry runs."""
    return 200, body.decode()


@dataclass(frozen=True)
class Webhook:
    """A webhook client. The URL usually contains a secret, so logs and receipts omit it."""

    url: str = field(repr=False)
    transport: Transport = http_post
    timeout_seconds: float = 10

    def deliver(self, requests_df: DataFrame) -> DataFrame:
        """Post each row's ``body`` once and add receipt columns. Failures are logged, not retried.

        Requests are sent every time the result is evaluated, so write it exactly once. If Spark
        recomputes a lost task, the receiver can deduplicate on ``request_key``, which is sent as
        the ``Idempotency-Key`` header.
        """
        if not self.url:
            logger.warning("No webhook address is set, so alerts are not sent")
            return requests_df.select(
                "*",
                F.lit("skipped").alias("outcome"),
                F.lit(None).cast("int").alias("status"),
                F.lit(None).cast("string").alias("response"),
            )
        schema = StructType([*requests_df.schema, *StructType.fromDDL(RECEIPT_SCHEMA)])
        return requests_df.mapInArrow(self._post_all, schema)

    def _post_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        receipt_type = pa.struct(
            {"outcome": pa.string(), "status": pa.int32(), "response": pa.string()}
        )
        for batch in batches:
            results = map(
                self._post, batch["request_key"].to_pylist(), batch["body"].to_pylist()
            )
            receipts = pa.array(list(results), receipt_type)
            yield pa.record_batch(
                [*batch.columns, *receipts.flatten()],
                names=[*batch.column_names, *receipt_type.names],
            )

    def _post(self, key: str, body: str) -> tuple[str, int | None, str]:
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": key,
            "User-Agent": "ticklake",
        }
        try:
            status, text = self.transport(
                self.url, body.encode(), headers, self.timeout_seconds
            )
        except Exception as error:
            error_msg = repr(error).replace(self.url, "<webhook>")
            logger.error("Webhook request %s failed: %s", key, error_msg)
            return "failed", None, error_msg
        if status >= 400:
            logger.error(
                "Webhook request %s was refused with status %d: %s", key, status, text
            )
            return "refused", status, text
        return "delivered", status, text
