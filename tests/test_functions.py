from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import (
    collect_rows,
    table,
    make_transaction,
    make_transactions_df,
    utc,
)
from tillhouse.functions import money, parsing, times
from tillhouse.operators.star import with_offer_and_price


def assert_maps(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    input_df = table(spark, f"value {input_type}", [(value,) for value in cases])
    results = [
        result for (result,) in collect_rows(input_df.select(column_fn(col("value"))))
    ]
    assert dict(zip(cases, results, strict=True)) == cases


def test_parse_id_accepts_only_64_bit_integers(spark):
    valid = {"7": 7, "7.0": 7, " 007 ": 7, "-7.00": -7, "3000000000": 3_000_000_000}
    valid[str(2**63 - 1)] = 2**63 - 1
    invalid = [None, "", " ", "7.5", "x7", "7x", "1e3", "7\n", "\t7", "٧", str(2**63)]
    assert_maps(spark, parsing.parse_id, valid | dict.fromkeys(invalid))


def test_parse_count_accepts_only_32_bit_integers(spark):
    assert_maps(
        spark, parsing.parse_count, {"2.0": 2, "-1": -1, "two": None, str(2**31): None}
    )


def test_parse_price_rounds_half_away_from_zero(spark):
    valid = {
        "9.995": "10",
        "-9.995": "-10",
        "0.005": "0.01",
        " .5 ": "0.5",
        "1e2": "100",
    }
    valid |= {
        "0e50": "0",
        "1e-99999999": "0",
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid = [None, "", "9,99", "$9.99", "NaN", "1d", "1e16", "1e99999999"]
    cases = {text: Decimal(price) for text, price in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, parsing.parse_price, cases)


def test_parse_flag(spark):
    cases = {"yes": True, " True ": True, "1": True, "NO": False, "f": False}
    assert_maps(
        spark,
        parsing.parse_flag,
        cases | dict.fromkeys([None, "", "maybe", "2", "truey"]),
    )


def test_parse_feed_time(spark):
    valid = {
        " 2020-06-15 ": utc("2020-06-15"),
        "2020-06-15T01:02:03": utc("2020-06-15 01:02:03"),
    }
    invalid = [
        "",
        "junk",
        "2020",
        "2020-02-30",
        "0000-01-01",
        "2020-06-15 24:00:00",
        "2020-6-1",
    ]
    assert_maps(spark, parsing.parse_feed_time, valid | dict.fromkeys(invalid))


def test_parse_iso_time_assumes_utc_unless_offset_is_given(spark):
    noon_suffixes = [
        "T12:00",
        " 12:00:00",
        "T12:00Z",
        "T14:00:00+02:00",
        "T10:30:00-0130",
        "T13:00+01",
    ]
    valid = {f"2024-05-01{suffix}": utc("2024-05-01 12:00") for suffix in noon_suffixes}
    valid["2024-05-01T12:00:00.1234567"] = utc("2024-05-01 12:00:00.123456")
    valid["2024-05-01T12:00:00,5"] = utc("2024-05-01 12:00:00.5")
    valid |= dict.fromkeys(
        ["20240501T120000Z", "20240501T1400+0200"], utc("2024-05-01 12:00")
    )
    invalid = [
        "",
        "soon",
        "2024",
        "2024-13-01T00:00:00",
        "2024-05-01T12:00:00 CET",
        "2024-05-01Z",
    ]
    assert_maps(spark, parsing.parse_iso_time, valid | dict.fromkeys(invalid))


def test_parse_iso_time_accepts_short_forms_but_rejects_malformed_input(spark):
    valid = dict.fromkeys(
        ["2024-05-01", "20240501", "20240501T0000"], utc("2024-05-01")
    )
    valid["20240501T120000,25+01"] = utc("2024-05-01 11:00:00.25")
    suffixes = [
        "T12",
        "T12+01",
        "T12:00.5",
        "T12:00:00.",
        "T12:00:00\n",
        "+01:00",
        "T25:00",
    ]
    invalid = [
        None,
        "0000-01-01",
        "yesterday!",
        *(f"2024-05-01{suffix}" for suffix in suffixes),
    ]
    assert_maps(spark, parsing.parse_iso_time, valid | dict.fromkeys(invalid))


def test_parse_city_extracts_second_to_last_address_field(spark):
    cases = {
        "note, 1 Elm St, flat 2,  ÉVRY , 9": "évry",
        "a,b,": "b",
        "a, b": None,
        "a, , c": None,
    }
    assert_maps(spark, parsing.parse_city, cases)


def test_word_set_returns_distinct_lowercase_tokens(spark):
    cases = {'Café-Mug 12" café': ["12", "café", "mug"], "--": [], None: None}
    assert_maps(spark, parsing.word_set, cases)


def test_date_parts_ignore_session_time_zone(spark):
    end_of_day = utc("2024-03-31 23:59:59.999999")
    before_epoch = utc("1969-12-31 23:30")
    midnight = utc("2024-04-01")
    expected_dates = {
        end_of_day: date(2024, 3, 31),
        midnight: date(2024, 4, 1),
        before_epoch: date(1969, 12, 31),
    }
    assert_maps(spark, times.utc_day, expected_dates, "timestamp")
    assert_maps(
        spark,
        times.utc_hour,
        {end_of_day: 23, midnight: 0, before_epoch: 23},
        "timestamp",
    )
    assert_maps(
        spark,
        times.is_midnight,
        {end_of_day: False, midnight: True, None: None},
        "timestamp",
    )
    assert_maps(
        spark, times.utc_midnight, {date(2100, 1, 1): utc("2100-01-01")}, "date"
    )


@pytest.mark.parametrize(
    ("multipliers", "paid"),
    [
        (money.DEFAULT_MULTIPLIERS, [15, 25, 35, 45, 50, 100]),
        (money.FIRST_OFFER_ONLY, [15, 100, 100, 100, 100, 100]),
        (money.PERCENT_OFF, [85, 75, 65, 55, 50, 100]),
        ({}, [100] * 6),
    ],
)
def test_paid_price_is_per_unit(spark, multipliers, paid):
    rows = [
        make_transaction(code, units=3, **{f"offer_{code}": True})
        for code in range(1, 6)
    ]
    rows += [make_transaction(6), make_transaction(7, offer_1=True, unit_price=None)]
    priced_df = with_offer_and_price(make_transactions_df(spark, *rows), multipliers)
    assert [
        price for (price,) in collect_rows(priced_df.select(money.PAID_PRICE_COLUMN))
    ] == [*paid, None]


def test_offer_rules_interpret_same_flags_differently(spark):
    schema = ", ".join(f"{name} string" for name in money.OFFER_CODES)
    flags_df = table(spark, schema, [("", "False", "3", " YES ", "true"), (None,) * 5])
    offers_df = flags_df.select(
        *[money.redeemed_offer(rule).alias(rule) for rule in money.OfferRule]
    )
    assert collect_rows(offers_df.select("present", "code", "true")) == [
        ("2", "3", "4"),
        (None,) * 3,
    ]
