import math
import unicodedata
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.functions import aggregates, geo, numbers, text, times
from starmill.operators.frames import create_local_df
from starmill.schema import REAL, TEXT, TIME, WHOLE
from tests.support import awkward, plain_csv


def apply_column_function(spark, function, *columns: list, kind: str = TEXT) -> list:
    df = create_local_df(
        spark, zip(*columns), {f"c{index}": kind for index in range(len(columns))}
    )
    return (
        df.select(function(*df.columns).alias("result")).toArrow()["result"].to_pylist()
    )


def fold(value: str) -> str:
    return (
        "".join(filter(str.isascii, unicodedata.normalize("NFKD", value)))
        .strip()
        .lower()
    )


def test_ascii_fold_matches_nfkd_for_every_character(spark):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code <= 0xDFFF]
    values = [
        "|".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    df = spark.createDataFrame(pa.table({"value": values})).repartition(8)
    assert dict(df.select("value", text.ascii_fold("value")).collect()) == {
        value: fold(value) for value in values
    }


def test_ascii_fold_trims_whitespace_after_folding(spark):
    values = [*awkward.CITIES, "´Straße ½", "東 kyo", "\N{EM SPACE}x\x1f"]
    assert apply_column_function(spark, text.ascii_fold, [*values, None]) == [
        *map(fold, values),
        None,
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    values=st.lists(
        st.text(
            alphabet=text.WHITESPACE + "aÉßİ\N{ZERO WIDTH SPACE}\N{BYTE ORDER MARK}😀"
        ),
        min_size=20,
    )
)
def test_trim_and_case_conversion_are_unicode_aware(spark, values):
    assert apply_column_function(spark, text.trim_lower, values) == [
        value.strip().lower() for value in values
    ]
    assert apply_column_function(spark, text.trim_upper, values) == [
        value.strip().upper() for value in values
    ]


def test_words_ignore_case_and_punctuation(spark):
    assert apply_column_function(spark, text.words, ['Bú, "ok"!\nZÉ 📦 42', ""]) == [
        ["bú", "ok", "zé", "42"],
        [],
    ]


def test_parse_time_accepts_only_valid_iso_timestamps(spark):
    valid = [
        "2024-02-29",
        "2023-03-12 02:30",
        "2023-01-05T10:00:59",
        "1678-01-01",
        "2261-12-31 23:59:59.999999",
    ]
    invalid = [
        *awkward.INVALID_TIMESTAMPS,
        "2262-01-01",
        "2023-1-5",
        "2023-01-05 10",
        "2023-01-05 10:00:60",
        "2023",
        None,
    ]
    invalid += [
        "2023-01-05 10:00:00.",
        "2023-01-05 10:00:00.1234567",
        "2023-01-05t10:00",
        "２０２３-01-05",
    ]
    assert apply_column_function(spark, times.parse_time, valid) == list(
        map(datetime.fromisoformat, valid)
    )
    assert apply_column_function(spark, times.parse_time, invalid) == [None] * len(
        invalid
    )


def test_whole_days_are_floored(spark):
    start = datetime(2023, 3, 11, 12)
    tick = timedelta(microseconds=1)
    deltas = [
        timedelta(days=days) + ticks * tick
        for days in (-120_000, -1, 0, 1, 80_000)
        for ticks in (-1, 0, 1)
    ]
    ends = [start + delta for delta in deltas]
    actual = apply_column_function(
        spark,
        times.whole_days_between,
        [start] * (len(ends) + 1),
        [*ends, None],
        kind=TIME,
    )
    assert actual == [*(delta.days for delta in deltas), None]


def test_calendar_attributes(spark):
    friday_to_monday = [
        datetime(2023, 12, 29, 23, 59) + timedelta(days=day) for day in range(4)
    ]
    assert apply_column_function(
        spark, times.date_key, friday_to_monday, kind=TIME
    ) == [20231229, 20231230, 20231231, 20240101]
    assert apply_column_function(
        spark, times.is_weekend, friday_to_monday, kind=TIME
    ) == [False, True, True, False]
    assert apply_column_function(
        spark, times.month_start, friday_to_monday[2:], kind=TIME
    ) == [date(2023, 12, 1), date(2024, 1, 1)]


@pytest.mark.parametrize(
    ("function", "kind"), [(numbers.parse_whole, WHOLE), (numbers.parse_real, REAL)]
)
def test_number_parsers_accept_only_plain_decimal_notation(spark, function, kind):
    values = [
        "0",
        "-007",
        "9" * 18,
        "1.50",
        "-0.5",
        ".5",
        "1 ",
        "1\n",
        "inf",
        "",
        None,
        *awkward.EDGE_CASE_FIELDS,
    ]
    assert apply_column_function(spark, function, values) == [
        plain_csv.parse_value(value, kind) for value in values
    ]


def test_cents_rounds_half_away_from_zero_and_maps_invalid_amounts_to_zero(spark):
    expected = {
        19.99: 1999,
        0.125: 13,
        -0.125: -13,
        0.004: 0,
        1e12: 10**14,
        1.005: 101,
        -2.675: -268,
    }
    expected |= dict.fromkeys([2e12, -math.inf, math.nan, None], 0)
    assert apply_column_function(
        spark, numbers.cents, list(expected), kind=REAL
    ) == list(expected.values())


def test_great_circle_distances(spark):
    point_pairs = [
        (0, 0, 0, 90),
        (-12.3, 40, 12.3, -140),
        (5, 5, 5, 5),
        (0, 179.5, 0, -179.5),
        (None, 0, 0, 0),
    ]
    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    actual = apply_column_function(
        spark, geo.great_circle_km, *zip(*point_pairs), kind=REAL
    )
    assert actual == pytest.approx(
        [half_circumference / 2, half_circumference, 0, half_circumference / 180, None]
    )


def test_first_non_null_skips_nulls_regardless_of_partitioning(spark):
    df = create_local_df(
        spark, [(3, "c"), (1, None), (2, "b")], {"row_seq": WHOLE, "value": TEXT}
    )
    assert df.repartition(3).agg(aggregates.first_non_null("value")).first()[0] == "b"
