"""Tests for frame, message and line ingestion on synthetic data, some deliberately malformed."""

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.building import (
    START_EPOCH,
    format_time_at,
    make_frame_json,
    make_df,
    make_bronze_lines_df,
    make_messages_df,
    datetime_at,
)
from tests.comparing import assert_same_rows, collect_rows
from ticklake.operators import ingest
from ticklake.schemas import TICK_FIELDS

# Each example runs a Spark job, so use a few examples with many rows each.
few_large_examples = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)

NULL_TICK_FIELDS = (None, None, None, None)
INT64_VALUES = st.integers(-(2**63), 2**63 - 1)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | INT64_VALUES | st.floats() | st.text('ab1 :,"\\{}é\n'),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.just("symbol"), children),
    max_leaves=2,
)


def make_ticker_frames_df(spark, payloads):
    rows = [
        (index, datetime_at(7.9), payload) for index, payload in enumerate(payloads)
    ]
    return make_df(spark, "ticker_frames", rows)


def assert_decoded(spark, cases):
    """Check decoding against ``cases``, a list of (message value, expected tick fields) pairs."""
    messages_df = make_messages_df(spark, [(0, value) for value, _ in cases])
    decoded_df = ingest.decode_ticks(messages_df).select("message_offset", *TICK_FIELDS)
    assert_same_rows(
        decoded_df,
        [(offset, *tick) for offset, (_, tick) in enumerate(cases)],
        tolerance=0,
    )


def test_valid_frames_are_normalized_to_ticks(spark):
    cases = {
        '{"stream":"abcusdt@ticker","data":{"E":1704067200999,"c":"42000.50"}}': (
            "ABC",
            42000.5,
        ),
        '{"stream":"busdt","data":{"e":"x","E":1704067200000,"c":"2.125","C":7}}': (
            "B",
            2.125,
        ),
        '{"stream":"abcxyz@ticker","data":{"E":1704067200500,"c":0.053}}': (
            "ABCXYZ@TICKER",
            0.053,
        ),
        '{"data":{"c":" -1.5e2 ","E":1704067200000},"stream":"usdtxyz"}': ("", -150.0),
        make_frame_json(" größeusdtusdt", 0, "0"): (" GRÖSSE", 0.0),
        make_frame_json("aUSDT", 0, "Infinity"): ("AUSDT", math.inf),
        make_frame_json("nusdt", 0, "NaN"): ("N", math.nan),
    }
    expected = [
        (symbol, price, START_EPOCH, format_time_at(7))
        for symbol, price in cases.values()
    ]
    assert_same_rows(
        ingest.normalize_frames(make_ticker_frames_df(spark, cases)), expected
    )


def test_quote_currency_is_configurable(spark):
    frames_df = make_ticker_frames_df(spark, [make_frame_json("abceur@ticker", 0, "1")])
    assert ingest.normalize_frames(frames_df, quote="eur").first().symbol == "ABC"


def test_invalid_frames_are_rejected_with_first_failure_reason(spark):
    cases = {
        "": "not_json",
        "not json": "not_json",
        make_frame_json("a", 0, "1")[:-1]: "not_json",
        make_frame_json("a", 0, "1") + "}": "not_json",
        f"[{make_frame_json('a', 0, '1')}]": "not_json",
        '{"result":null}': "no_stream",
        '{"stream":5,"data":{"E":1,"c":"1"}}': "no_stream",
        '{"stream":"a","data":[{"E":1,"c":"1"}]}': "no_data",
        '{"stream":"a","data":"{}"}': "no_data",
        '{"stream":"a","data":{"C":"1"}}': "bad_price",
        make_frame_json("a", 0, "1,5"): "bad_price",
        make_frame_json("a", 0, "1d"): "bad_price",
        '{"stream":"a","data":{"E":"1","c":"1"}}': "bad_time",
        '{"stream":"a","data":{"E":1.0,"c":"1"}}': "bad_time",
    }
    frames_df = make_ticker_frames_df(spark, cases)
    assert ingest.normalize_frames(frames_df).isEmpty()
    assert (
        dict(
            collect_rows(
                ingest.get_rejected_frames(frames_df).select("frame", "reason")
            )
        )
        == cases
    )


def test_invalid_field_is_null_and_malformed_payload_is_all_nulls(spark):
    valid_payload = (
        b'{"symbol": "A", "price_usd": 1.5, "timestamp": 7, "ingest_time": "1"}'
    )
    cases = [
        (valid_payload, ("A", 1.5, 7, "1")),
        (valid_payload.replace(b"1.5", b'"1.5"'), ("A", None, 7, "1")),
        (valid_payload.replace(b"1.5", b'"NaN"'), ("A", None, 7, "1")),
        (valid_payload.replace(b"1.5", b"NaN"), ("A", math.nan, 7, "1")),
        (valid_payload.replace(b"7", b"7.0"), ("A", 1.5, None, "1")),
        (valid_payload.replace(b"7", b"7" * 25), ("A", 1.5, None, "1")),
        (valid_payload.replace(b'"A"', b"12"), (None, 1.5, 7, "1")),
        (valid_payload.replace(b"symbol", b"Symbol"), (None, 1.5, 7, "1")),
        (valid_payload.replace(b"A", b"\\u00d1\\\\"), ("Ñ\\", 1.5, 7, "1")),
        (valid_payload.replace(b"}", b', "symbol": "B"}'), ("B", 1.5, 7, "1")),
        (valid_payload.replace(b"A", b"\xff"), NULL_TICK_FIELDS),
        (valid_payload.replace(b"1.5", b"01.5"), NULL_TICK_FIELDS),
        (valid_payload.replace(b'"', b"'"), NULL_TICK_FIELDS),
        (valid_payload[:-1], NULL_TICK_FIELDS),
        (valid_payload + b"x", NULL_TICK_FIELDS),
        (valid_payload + b"," + valid_payload, NULL_TICK_FIELDS),
        (b"[" + valid_payload + b"]", NULL_TICK_FIELDS),
        (b"", NULL_TICK_FIELDS),
        (None, NULL_TICK_FIELDS),
    ]
    assert_decoded(spark, cases)


@few_large_examples
@given(
    st.lists(
        st.dictionaries(st.sampled_from([*TICK_FIELDS, "x\\"]), JSON_VALUES),
        min_size=60,
    )
)
def test_decoding_matches_standard_json_parser(spark, records):
    def expected_fields(tick: dict) -> tuple:
        field_types = zip(TICK_FIELDS, [(str,), (float, int), (int,), (str,)])
        return tuple(
            (
                allowed_types[0](tick[name])
                if type(tick.get(name)) in allowed_types
                else None
            )
            for name, allowed_types in field_types
        )

    dump_options = [
        {},
        {"ensure_ascii": False, "separators": (",", ":")},
        {"indent": 1},
    ]
    cases = [
        (json.dumps(tick, **options), tick)
        for tick in records
        for options in dump_options
    ]
    assert_decoded(
        spark, [(payload.encode(), expected_fields(tick)) for payload, tick in cases]
    )


@few_large_examples
@given(
    st.lists(
        st.tuples(
            *(st.none() | s for s in (st.text(), st.floats(), INT64_VALUES, st.text()))
        ),
        min_size=60,
    )
)
def test_encode_decode_round_trip(spark, ticks):
    ticks = [
        *ticks,
        NULL_TICK_FIELDS,
        ('"price_usd":"NaN"', -math.inf, 0, ""),
        ("A", 5e-324, 1, "1"),
    ]
    messages_df = ingest.encode_ticks(make_df(spark, "raw_ticks", ticks))
    assert_same_rows(
        ingest.decode_ticks(messages_df).select(*TICK_FIELDS), ticks, tolerance=0
    )


def test_bronze_lines_accept_any_text_and_replace_line_breaks_with_spaces(spark):
    values = [b"a\r\nb\nc", b" ", "ñ{".encode(), b"\xc3(", b"", None]
    lines_df = ingest.to_bronze_lines(
        make_messages_df(spark, [(0, value) for value in values])
    )
    assert_same_rows(
        lines_df.select("message_offset", "line"), [(0, "a  b c"), (1, " "), (2, "ñ{")]
    )


def test_duplicate_json_key_uses_type_of_last_value(spark):
    lines_df = make_bronze_lines_df(
        spark, ['{"a": 1, "b": 1e3, "a": "1", "A": {"c": []}, "": NaN}', "{}", "[1]"]
    )
    expected = [("a", "string"), ("b", "float"), ("A", "object"), ("", "float")]
    assert_same_rows(
        ingest.explode_json_fields(lines_df).select("field_name", "json_type"), expected
    )
