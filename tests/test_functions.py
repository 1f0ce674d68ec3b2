"""Column function tests. The session time zone observes DST, which must not affect results."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from tellerlake.functions import json_text, times, values
from tests.building import create_df
from tests.comparing import to_sorted_tuples

NEW_YORK_DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


@pytest.fixture
def assert_maps(harsh_spark):
    """Assert that a function of the column ``value`` maps each key of ``cases`` to its value."""

    def check(column_fn, data_type, cases):
        df = create_df(harsh_spark, f"place int, value {data_type}", enumerate(cases))
        actual = to_sorted_tuples(
            df.select("place", column_fn(F.col("value")).alias("result"))
        )
        assert {value: result for value, (_, result) in zip(cases, actual)} == cases

    return check


def test_parse_iso_time_drops_offset_without_converting(assert_maps):
    invalid = [
        None,
        "",
        "2025",
        "2025-3-9",
        "2025-02-30T00:00:00Z",
        "1741487400",
        "now",
        "T02:30",
    ]
    cases = {
        "2025-03-09T02:30:00.000000Z": NEW_YORK_DST_GAP_TIME,
        "2025-03-09 02:30:00": NEW_YORK_DST_GAP_TIME,
        "2025-03-09T02:30:00-05:00": NEW_YORK_DST_GAP_TIME,
        "2025-03-09T02:30:00.25+00:00": NEW_YORK_DST_GAP_TIME + timedelta(seconds=0.25),
    }
    assert_maps(times.parse_iso_time, "string", cases | dict.fromkeys(invalid))


def test_start_of_hour_truncates_timestamp(assert_maps):
    cases = {
        NEW_YORK_DST_GAP_TIME: datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 23, 59, 59, 999_999): datetime(1969, 12, 31, 23),
        None: None,
    }
    assert_maps(times.start_of_hour, "timestamp_ntz", cases)


def test_iso_text_omits_zero_fractional_seconds(assert_maps):
    cases = {
        NEW_YORK_DST_GAP_TIME: "2025-03-09T02:30:00+00:00",
        datetime(2025, 4, 20, 10, 0, 0, 123_000): "2025-04-20T10:00:00.123000+00:00",
        datetime(1969, 12, 31, 23, 59, 59, 1): "1969-12-31T23:59:59.000001+00:00",
    }
    assert_maps(times.iso_text, "timestamp_ntz", cases)


def test_from_epoch_millis_returns_null_when_out_of_range(assert_maps):
    cases = {
        0: times.EPOCH,
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_000),
        2**62: None,
    }
    assert_maps(times.from_epoch_millis, "bigint", cases)


def test_as_utc_converts_timezone_aware_datetime():
    berlin_time = datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=1)))
    assert (
        times.as_utc(berlin_time)
        == times.as_utc(datetime(2025, 1, 1))
        == datetime(2025, 1, 1)
    )


def test_bytes_are_decoded_leniently(assert_maps):
    cases = {None: None, b"": None, b"a\xffb": "a�b", "é".encode(): "é"}
    assert_maps(values.decode_utf8, "binary", cases)


def test_ids_round_half_away_from_zero(assert_maps):
    cases = {"12": 12, "12.5": 13, "-12.5": -13, "1e3": 1000, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys(["x", "", "#7", "NaN", "true", str(2**63)])
    assert_maps(
        lambda col: values.lenient_cast(col, "bigint"), "string", cases | invalid
    )


def test_surrogate_key_uses_placeholder_for_null(assert_maps):
    cases = {"a": md5(b"7-a").hexdigest(), None: md5(b"7-_null_").hexdigest()}
    assert_maps(lambda col: values.surrogate_key(F.lit(7), col), "string", cases)


def test_well_formed_json_is_exactly_one_value(assert_maps):
    # The malformed JSON strings are synthetic.
    valid = ['{"a": 1}', " [1,\n2] ", "null", "17", '"ping"']
    invalid = [
        None,
        "",
        " ",
        "{bad",
        "{} x",
        "{}{}",
        "1,2",
        "1]",
        "{'a': 1}",
        "NaN",
        '{"a":1,"a":2}',
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(lambda _: json_text.is_well_formed("value"), "string", cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_cast_fails_on_overflow(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)

    def downcast(amount):
        df = create_df(session, "amount decimal(18,2)", [(Decimal(amount),), (None,)])
        return to_sorted_tuples(
            df.select(values.strict_cast(F.col("amount"), "decimal(12,2)"))
        )

    assert downcast("9999999999.99") == [(None,), (Decimal("9999999999.99"),)]
    with pytest.raises(Exception, match="10000000000.00 does not fit"):
        downcast("10000000000")
