import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql import functions as F

from sparehouse.functions.columns import (
    case_when,
    parse_boolean,
    is_true,
    positive_or_null,
)
from sparehouse.functions.exact import compare_percent, percent, ratio, ratio_sort_key
from sparehouse.functions.periods import Period, in_months, last_saturday, utc_day


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def decimal_literals(*literals):
    """Parse strings as SQL literals, preserving their decimal scale."""
    return map(F.expr, literals)


def test_percent_rounds_once_half_away_from_zero(spark):
    results = evaluate(
        spark,
        percent(*decimal_literals("201", "20000")),
        percent(*decimal_literals("-201", "20000")),
        percent(*decimal_literals("123454996", "10000000000"), scale=4),
    )
    assert results == [Decimal("1.01"), Decimal("-1.01"), Decimal("1.2345")]


def test_ratio_is_null_for_zero_divisor_or_null_operand(spark):
    cases = [("1", "0"), ("NULL", "1"), ("1", "NULL")]
    assert (
        evaluate(spark, *(ratio(*decimal_literals(*case), scale=2) for case in cases))
        == [None] * 3
    )


@pytest.mark.parametrize("scale", [1, 2, 4, 6])
def test_ratio_matches_exact_fractions(spark, scale):
    rng = random.Random(scale)

    def amount():
        return Decimal(
            rng.choice([-1, 1]) * rng.randrange(1, 10 ** rng.randrange(1, 16))
        ).scaleb(-2)

    pairs = spark.createDataFrame(
        [(amount(), amount()) for _ in range(2000)], "n decimal(22,2), d decimal(22,2)"
    )
    for numerator, denominator, result in pairs.select(
        "*", ratio("n", "d", scale, 22)
    ).collect():
        exact = Fraction(numerator) / Fraction(denominator) * 10**scale
        assert result.scaleb(scale) == floor(abs(exact) + Fraction(1, 2)) * (
            1 if exact > 0 else -1
        )


def test_compare_percent_uses_unrounded_ratio(spark):
    cases = [
        ("800000000.01", "1000000000.00"),
        ("80", "100"),
        ("-80", "-100"),
        ("-81", "-100"),
        ("1", "0"),
    ]
    results = evaluate(
        spark, *(compare_percent(*decimal_literals(*case), 80) <= 0 for case in cases)
    )
    assert results == [False, True, True, False, None]


def test_operands_can_be_compound_expressions(spark):
    on_threshold = compare_percent(*decimal_literals("1 - 2", "1 - 5"), 25) == 0
    assert evaluate(
        spark, on_threshold, percent(*decimal_literals("3 - 2", "1 + 3"))
    ) == [True, 25]


def test_ratio_sort_key_exceeds_double_precision(spark):
    def sort_key(amount, count):
        return ratio_sort_key(*decimal_literals(amount, str(count)))

    max_long = 2**63 - 1
    comparisons = (
        sort_key("0.01", max_long) < sort_key("0.01", max_long - 1),
        sort_key("1.00", 3) == sort_key("7.00", 21),
        sort_key("-1.00", 3) < sort_key("1.00", -4),
        sort_key("1.00", 0).isNull(),
    )
    assert evaluate(spark, *comparisons) == [True] * 4


def test_case_when_returns_first_matching_branch(spark):
    cases = [
        (F.lit(None).cast("boolean"), "unknown"),
        (F.lit(True), "first"),
        (F.lit(True), "second"),
    ]
    results = evaluate(
        spark, case_when(cases), case_when(cases[:1], "rest"), case_when([], "rest")
    )
    assert results == ["first", "rest", "rest"]


def test_null_is_neither_true_nor_positive(spark):
    assert evaluate(
        spark, *map(is_true, decimal_literals("true", "false", "NULL"))
    ) == [True, False, False]
    assert evaluate(
        spark, *map(positive_or_null, decimal_literals("2", "0", "-2", "NULL"))
    ) == [2, None, None, None]


def test_parse_boolean_ignores_case_but_not_whitespace(spark):
    expected = {
        "1": True,
        "tRUe": True,
        "0": False,
        "False": False,
        " 1": None,
        "true\n": None,
        "falſe": None,
    }
    assert evaluate(spark, *(parse_boolean(F.lit(text)) for text in expected)) == list(
        expected.values()
    )


def test_periods():
    year = Period.weeks_until(date(2026, 5, 30))
    assert (year.first, year.days, year.weeks) == (date(2025, 6, 1), 364, 52)
    assert year.previous() == Period(date(2024, 6, 2), date(2025, 5, 31))
    assert (
        last_saturday(date(2026, 6, 5))
        == last_saturday(date(2026, 5, 30))
        == date(2026, 5, 30)
    )


def test_in_months_excludes_unlisted_months(spark):
    months = [date(2026, 1, 1), date(2026, 3, 1)]
    days = [
        date(2025, 12, 31),
        date(2026, 1, 1),
        date(2026, 2, 10),
        date(2026, 3, 31),
        date(2026, 4, 1),
    ]
    assert evaluate(spark, *(in_months(F.lit(day), months) for day in days)) == [
        False,
        True,
        False,
        True,
        False,
    ]


def test_in_months_handles_nulls_and_empty_list(spark):
    january = date(2026, 1, 1)
    day = F.lit(date(2026, 1, 5))
    null_day = F.lit(None).cast("date")
    cases = [
        (null_day, [january, None]),
        (day, [january, None]),
        (day, []),
        (day, [None]),
        (null_day, [january]),
    ]
    assert evaluate(spark, *(is_true(in_months(*case)) for case in cases)) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_utc_day_before_the_epoch(spark):
    days = evaluate(
        spark, *(utc_day(F.timestamp_micros(F.lit(micros))) for micros in (-1, 0))
    )
    assert days == [date(1969, 12, 31), date(1970, 1, 1)]
