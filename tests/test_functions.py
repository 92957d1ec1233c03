import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adloom.functions.dates import timezone_or_utc
from adloom.functions.numbers import rounded_ratio
from adloom.functions.parsing import parse
from adloom.functions.text import extract_url_tag
from adloom.schemas import DATE, DECIMAL, LONG, TIMESTAMP_NTZ

# The malformed values are synthetic test data.
PARSE_CASES = {
    LONG: {"12": 12, "-007": -7, "9" * 18: 10**18 - 1}
    | dict.fromkeys(
        ["", " 1", "1\n", "+1", "1.0", "1e3", "1,204", "١٢", "9" * 19, None]
    ),
    DECIMAL: {"1.005": Decimal("1.005"), "-3": -3, "9" * 12: 10**12 - 1}
    | dict.fromkeys([".5", "1.", "NaN", "0.1234567", "9" * 13, "4.10 USD"]),
    DATE: {"2024-02-29": date(2024, 2, 29)}
    | dict.fromkeys(["2023-02-29", "2024-1-5", "2024", "2024-01-05T00", "0000-01-01"]),
    TIMESTAMP_NTZ: {
        "2024-01-29T23:30:00-0530": datetime(2024, 1, 30, 5),
        "2024-01-01T00:15:00+0045": datetime(2023, 12, 31, 23, 30),
        "2024-03-10T02:30:00-0030": datetime(2024, 3, 10, 3),
    }
    | dict.fromkeys(
        ["2024-01-29T24:00:00+0000", "2024-02-30T01:00:00+0000", "2024-01-29T10:00:00Z"]
    ),
}


def evaluate_expression(spark, expression, inputs):
    df = spark.createDataFrame(pa.table({"text": list(inputs)}))
    if isinstance(expression, str):
        return dict(df.selectExpr("text", expression).collect())
    return dict(df.select("text", expression).collect())


@pytest.mark.parametrize("kind", PARSE_CASES, ids=str)
def test_parse_accepts_only_well_formed_strings(spark, kind):
    assert (
        evaluate_expression(spark, parse("text", kind), PARSE_CASES[kind])
        == PARSE_CASES[kind]
    )


def test_timezone_falls_back_to_utc_without_exact_name_match(spark):
    zones = {"Asia/Kathmandu": "Asia/Kathmandu", "EST": "EST"}
    zones |= dict.fromkeys(
        ["asia/tokyo", "+05:00", "PST", "Factory", "Nowhere/Unset", "", None], "UTC"
    )
    assert evaluate_expression(spark, timezone_or_utc("text"), zones) == zones


def test_extract_url_tag_uses_first_matching_key_value_pair(spark):
    tags = {
        "k=a&k=b": "a",
        "k&k=b=c": "b=c",
        "xk=a&k=": "",
        "K=a& k=b": None,
        "x=k=1": None,
    }
    assert evaluate_expression(spark, extract_url_tag("text", "k"), tags) == tags


@st.composite
def near_ties(draw):
    """Generate (micros, divisor) pairs with a quotient within 1e-6 of a 4-decimal rounding tie."""
    divisor = draw(st.integers(1, 10**9))
    tie = draw(st.integers(-(10**6), 10**6)) * 100 + 50
    return tie * divisor + draw(st.integers(-1, 1)), divisor


operands = near_ties() | st.tuples(
    st.integers(1 - 10**18, 10**18 - 1), st.integers(-(10**9), 10**9)
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(operands, min_size=20, max_size=40), st.sampled_from([1, 100, 1000]))
def test_rounded_ratio_matches_exact_quotient_rounded_half_away_from_zero(
    spark, pairs, factor
):
    amounts = pa.array(
        [Decimal(micros).scaleb(-6) for micros, _ in pairs], pa.decimal128(18, 6)
    )
    df = spark.createDataFrame(
        pa.table({"amount": amounts, "count": [count for _, count in pairs]})
    )
    ratio = rounded_ratio("amount", "count", factor, places=4)
    for amount, count, actual in df.selectExpr("*", ratio).collect():
        if count == 0:
            assert actual is None
            continue
        exact = Fraction(amount) * factor / count * 10**4
        magnitude = math.floor(abs(exact) + Fraction(1, 2))
        assert Fraction(actual) * 10**4 == (magnitude if exact > 0 else -magnitude)
