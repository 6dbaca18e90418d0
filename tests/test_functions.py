"""Tests for column expressions, focused on edge cases where plausible implementations differ."""

import unicodedata
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, product
from urllib.parse import quote_plus

import pytest
from pyspark.sql.functions import col, lit

from tallyroad.functions import address, dates, money, text
from tallyroad.sources.schemas import create_small_dataframe
from tests.support import run_sql

# (raw address, expected eligibility, expected lookup key)
KEY_CASES = [
    ("서울특별시 중구 가람로31길 12-10", True, "서울특별시 가람로31길 12-10"),
    ("부산 중구 가람로 12 - 3 101호", True, "부산광역시 가람로 12-3"),
    ("서울 중구 가람로 12  - 3", True, "서울특별시 가람로 12"),
    ("서울 중구 가람로 31길 12", True, "서울특별시 가람로 31"),
    ("경기 누리시 가람로 5-", True, "경기도 가람로 5-"),
    ("세종 가람대로 7", True, "세종 가람대로 7"),
    (" 서울 중구 가람로 1", True, " 가람로 1"),
    ("\t서울 중구 가람로 1", True, "서울특별시 가람로 1"),
    ("　제주  가람로 1", True, "제주도 가람로 1"),
    ("부산 중구 ABC로 55", True, "부산 중구 ABC로 55"),
    ("서울 중구 4.19로 8", True, "서울특별시 19로 8"),
    ("서울 가| 3 가람로 1", True, "서울특별시 가| 3"),
    ("서울 중구 가람로 1２", True, "서울특별시 가람로 1２"),
    ("서울 중구 가람로 ２", False, "서울특별시 가람로 ２"),
    ("서울 중구 가람로12", False, "서울 중구 가람로12"),
    ("서울 중구 가람동 12 - 3", False, "서울 중구 가람동 12-3"),
    ("충북 " + "메모" * 50_000 + " 가람길 9", True, "충청북도 가람길 9"),
    ("", False, ""),
    (None, None, None),
]


def evaluate(spark, expression, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], {"value": data_type}
    )
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def test_eligibility_and_lookup_keys(spark):
    texts, eligible, keys = map(list, zip(*KEY_CASES))
    assert evaluate(spark, address.is_road_address, texts) == eligible
    assert evaluate(spark, address.lookup_key, texts) == keys


def test_all_sample_provinces_except_sejong_have_an_alias(data_root):
    _, provinces = run_sql(
        f"{data_root}/sf0.1",
        "SELECT DISTINCT province FROM gazetteer WHERE province IS NOT NULL",
    )
    assert {name for (name,) in provinces} - set(address.PROVINCE_ALIASES.values()) == {
        "세종특별자치시"
    }
    assert all(
        alias in (name[:2], name[0] + name[2])
        for alias, name in address.PROVINCE_ALIASES.items()
    )


def test_province_aliases_can_be_overridden(spark):
    raw_addresses = ["세종 가람로 1", "서울 가람로 1"]
    custom_keys = evaluate(
        spark,
        lambda value: address.lookup_key(value, {"세종": "세종특별자치시"}),
        raw_addresses,
    )
    assert custom_keys == ["세종특별자치시 가람로 1", "서울 가람로 1"]
    assert (
        evaluate(spark, lambda value: address.lookup_key(value, {}), raw_addresses)
        == raw_addresses
    )


def test_building_key_omits_sub_number_only_when_zero(spark):
    keys = evaluate(
        spark,
        lambda sub: address.building_key(lit("P"), lit("R"), lit("1"), sub),
        ["0", "00", "2", "", None],
    )
    assert keys == ["P R 1", "P R 1-00", "P R 1-2", "P R 1-", None]


def test_respace_normalizes_whitespace_and_unicode(spark):
    cases = {
        " 가람로  31길12\t": "가람로31길 12",
        "가람로 7번길 ３": "가람로7번길 3",
        "가람로123번지": "가람로123번지",
        "가람로12-3": "가람로 12-3",
        unicodedata.normalize("NFD", "가람길9"): "가람길 9",
        None: None,
    }
    assert evaluate(spark, address.respace, cases) == list(cases.values())


def test_form_encoding_matches_standard_library(spark):
    values = [" 가람로 1-2", "".join(map(chr, range(1, 128))), "%7E 🎁"]
    assert evaluate(spark, text.form_encode, values) == [
        quote_plus(value) for value in values
    ]


def test_strings_share_edit_pattern_iff_edit_distance_is_one(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("1:🎁", repeat=length)
    ]
    patterns = dict(zip(words, map(set, evaluate(spark, text.edit_patterns, words))))

    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    for shorter, longer in combinations(words, 2):
        assert bool(patterns[shorter] & patterns[longer]) == is_one_edit_apart(
            shorter, longer
        ), (shorter, longer)


@pytest.mark.parametrize(
    ("day", "back", "month"),
    [
        (date(2021, 3, 31), 1, "2021-02"),
        (date(2021, 1, 1), 1, "2020-12"),
        (date(2021, 2, 28), 2, "2020-12"),
    ],
)
def test_cutoff_month(day, back, month):
    assert dates.cutoff_month(day, back) == month


@pytest.mark.parametrize("month", ["2021-5", "202105", "2021-13", "2021-05-01"])
def test_malformed_months_are_rejected(month):
    with pytest.raises(ValueError):
        dates.month_start_datetime(month)


def test_parse_compact_day_returns_null_for_invalid_dates(spark):
    days = ["20200229", "20210229", "2021011", "20210101\n", "２0210101", "", None]
    assert evaluate(spark, dates.parse_compact_day, days) == [
        date(2020, 2, 29),
        *[None] * 6,
    ]


def test_periods_round_down_before_epoch_and_ignore_dst(spark):
    times = [
        "1969-12-31 23:00:00",
        "1969-12-31 23:45:00",
        "1970-01-01 00:00:00",
        "2021-03-14 02:30:00",
    ]
    hour = timedelta(hours=1)
    periods = evaluate(
        spark,
        lambda value: dates.periods_since_epoch(value, hour),
        times,
        "timestamp_ntz",
    )
    assert periods == [
        (datetime.fromisoformat(time) - datetime(1970, 1, 1)) // hour for time in times
    ]


def test_percentages_are_rounded_only_once(spark):
    amounts = [
        Decimal(value)
        for value in ("0.0001", "-0.0001", "0.0003", "99999999999999.9999")
    ]
    rate = Decimal("49.9999")
    shares = evaluate(
        spark,
        lambda value: money.percent_of(value, lit(rate).cast(money.MONEY_TYPE)),
        amounts,
        money.TOTAL_TYPE,
    )
    assert shares == [
        (amount * rate / 100).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for amount in amounts
    ]
