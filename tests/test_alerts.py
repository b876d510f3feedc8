"""Tests for price alerts, their formatting and delivery. The webhook URL and token are fake."""

import io
import json
import random
import urllib.error
import uuid
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.building import START_EPOCH, message, make_replay
from tests.comparing import assert_same_rows, collect_rows
from tests.faults import delete_last_commit
from ticklake.functions.wording import ALERT_PREFIX, format_money, format_percent
from ticklake.sources.webhook import Webhook, http_post
from ticklake.streaming import alerts
from ticklake.streaming.runtime import DEFAULT_TRIGGER

WEBHOOK_URL = "https://webhook.invalid/made-up-token"

BATCHES = [
    [
        message("A", 1, 100.0, arrival=1),
        message("A", 5, 42000.5, arrival=5),
        message("B", 5, 0.0, arrival=5),
        message(None, 6, 7.0, arrival=6),
        message("C", None, 7.0, arrival=6),
        message("A", 31, 43000.5, arrival=31),
        message("A", 31, 42900.0, arrival=32),
        message("B", 32, 2.675, arrival=32),
    ],
    [message("B", 2, 2.0, arrival=60), message("A", 91, 43000.5, arrival=91)],
    [message("B", 121, 50.0, arrival=121), message("A", 122, None, arrival=122)],
]
EXPECTED_MESSAGES = {
    f"{START_EPOCH}/A": "A: tracking started at $42,000.50",
    f"{START_EPOCH}/B": "B: tracking started at $0.00",
    f"{START_EPOCH + 30}/A": "A: $43,000.50, up +$1,000.00 (+2.38%), was $42,000.50",
    f"{START_EPOCH + 30}/B": "B: $2.67, up +$2.67 (+0.00%), was $0.00",
    f"{START_EPOCH + 60}/B": "B: $2.00, down -$0.67 (-25.23%), was $2.67",
    f"{START_EPOCH + 90}/A": "A: $43,000.50, flat (0.00%), was $43,000.50",
    f"{START_EPOCH + 120}/B": "B: $50.00, up +$48.00 (+2400.00%), was $2.00",
}


def job(sink, checkpoint, trigger=DEFAULT_TRIGGER):
    start_query = alerts.start_price_alerts
    return partial(
        start_query, alerts=sink, checkpoint=str(checkpoint), trigger=trigger
    )


def make_flaky_transport(requests_dir):
    """Return a transport that logs all requests, rejects "up" alerts and times out on "start"."""
    requests_dir.mkdir()

    def fake_post(url, body, headers, timeout):
        request = {
            "key": headers["Idempotency-Key"],
            "body": json.loads(body),
            "timeout": timeout,
        }
        (requests_dir / uuid.uuid4().hex).write_text(json.dumps(request))
        if b"tracking" in body:
            raise TimeoutError(f"No answer from {url}")
        return (429, "slow down") if b" up " in body else (204, "")

    return fake_post


def test_alerts_continue_after_failed_deliveries_and_crash(spark, tmp_path):
    webhook = Webhook(WEBHOOK_URL, make_flaky_transport(tmp_path / "inbox"))
    sink = alerts.AlertWebhookSink(spark, f"{tmp_path}/receipts", webhook)
    replay = make_replay(spark, *BATCHES)
    checkpoint = tmp_path / "checkpoint"
    replay.play(job(sink, checkpoint), batches=2)
    delete_last_commit(checkpoint)
    replay.play(job(sink, checkpoint))

    requests = [json.loads(file.read_text()) for file in (tmp_path / "inbox").iterdir()]
    resent_keys = [f"{START_EPOCH + 60}/B", f"{START_EPOCH + 90}/A"]
    assert sorted(request["key"] for request in requests) == sorted(
        [*EXPECTED_MESSAGES, *resent_keys]
    )
    for request in requests:
        assert request["body"] == {
            "content": ALERT_PREFIX + EXPECTED_MESSAGES[request["key"]]
        }
        assert request["timeout"] == 10

    receipts = sink.read().collect()
    assert sorted(receipt.message for receipt in receipts) == sorted(
        EXPECTED_MESSAGES.values()
    )
    expected_outcomes = {
        "start": "failed",
        "up": "refused",
        "down": "delivered",
        "flat": "delivered",
    }
    assert {
        (receipt.trend, receipt.outcome) for receipt in receipts
    } == expected_outcomes.items()
    assert not any(WEBHOOK_URL in receipt.response for receipt in receipts)


def test_missing_webhook_url_skips_delivery_but_updates_price_state(
    spark, tmp_path, caplog
):
    webhook = Webhook("", make_flaky_transport(tmp_path / "inbox"))
    sink = alerts.AlertWebhookSink(spark, f"{tmp_path}/receipts", webhook)
    make_replay(spark, *BATCHES).play(job(sink, tmp_path / "checkpoint"))
    expected = [(text, "skipped") for text in EXPECTED_MESSAGES.values()]
    assert_same_rows(sink.read().select("message", "outcome"), expected)
    assert not list((tmp_path / "inbox").iterdir())
    assert "No webhook address" in caplog.text


def test_slot_spanning_batches_is_updated_only_by_newer_tick(spark, tmp_path):
    sink = alerts.alert_sink(spark, f"{tmp_path}/alerts")
    replay = make_replay(
        spark,
        [message("A", 1, 1.0, arrival=1)],
        [message("A", 2, 2.0, arrival=2), message("A", 31, 3.0, arrival=31)],
        [message("A", 32, 4.0, arrival=32)],
        [message("A", 30, 9.0, arrival=33), message("A", 61, 5.0, arrival=61)],
    )
    replay.play(job(sink, tmp_path / "checkpoint"))
    latest_df = alerts.deduplicate_alerts(sink.read()).select(
        "slot_start", "price_usd", "previous_price"
    )
    assert_same_rows(
        latest_df,
        [
            (START_EPOCH, 2.0, None),
            (START_EPOCH + 30, 4.0, 2.0),
            (START_EPOCH + 60, 5.0, 4.0),
        ],
    )


def test_processing_time_trigger_emits_one_alert_per_symbol_for_backlog(
    spark, tmp_path, monkeypatch
):
    assert alerts.SLOT_TRIGGER == {"processingTime": "30 seconds"}
    monkeypatch.setitem(alerts.SLOT_TRIGGER, "processingTime", "100 milliseconds")
    sink = alerts.alert_sink(spark, f"{tmp_path}/alerts")
    backlog = [row for batch in BATCHES for row in batch]
    make_replay(spark, backlog).play(
        job(sink, tmp_path / "checkpoint", alerts.SLOT_TRIGGER)
    )
    assert_same_rows(
        sink.read().select("symbol", "price_usd"), [("A", 43000.5), ("B", 50.0)]
    )


def test_numbers_are_rounded_from_their_exact_binary_value(spark):
    rng = random.Random(0)
    numbers = [
        0.125,
        0.375,
        2.675,
        1.005,
        0.005,
        0.015,
        -0.001,
        -0.0,
        999.995,
        1e-12,
        -1234567.891,
    ]
    numbers += [
        round(rng.uniform(-1, 1) * 10**exponent, 3)
        for exponent in list(range(12)) * 300
    ]
    df = spark.createDataFrame([(number,) for number in numbers], "number double")
    formatted_df = df.select(
        format_money(F.col("number")), format_percent(F.col("number"))
    )
    assert collect_rows(formatted_df) == [
        (f"{number:,.2f}", f"{number:.2f}") for number in numbers
    ]


@pytest.mark.parametrize("status", [429, 500])
def test_http_post_returns_status_on_http_error(status):
    http_error = urllib.error.HTTPError(WEBHOOK_URL, status, "", {}, io.BytesIO(b"no"))
    with mock.patch("urllib.request.urlopen", side_effect=http_error) as urlopen:
        assert http_post(WEBHOOK_URL, b"{}", {}, 10) == (status, "no")
    (request,), kwargs = urlopen.call_args
    assert (request.method, request.data, kwargs) == ("POST", b"{}", {"timeout": 10})
