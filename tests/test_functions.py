"""Column functions on small hand-checked inputs, odd values included."""

from __future__ import annotations

from decimal import Decimal

import math

import pytest

from regiscope.functions import codes


def values(spark, expr, inputs, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(inputs)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr("v")).collect()]


def test_department_code(spark):
    got = values(spark, codes.department_code, ["07186", "2A004", "97411", "7", "", None, " 2A"])
    assert got == ["07", "2A", "97", "7", None, None, " 2"]


def test_parse_decimal_comma(spark):
    inputs = ["48,85", "-0,5", "1e2", "-", "1,234.5", "nan", None, "", " 3.5 ", "47,8 N", "1d", "inf", "1e999", ".5"]
    got = values(spark, codes.parse_decimal_comma, inputs)
    assert got == [48.85, -0.5, 100.0, None, None, None, None, None, 3.5, None, None, None, None, 0.5]


def test_normalize_code(spark):
    got = values(spark, codes.normalize_code, ["5499.0", "1000", None, "0100", "abc", "-0.5", "2A"])
    assert got == ["5499", "1000", None, "100", None, "0", None]
    long = ["9007199254740993", "-12345678901234567890.9", "9007199254740993e2", "12.5e-1", "0e999999999"]
    assert values(spark, codes.normalize_code, long) == ["9007199254740993", "-12345678901234567890", "900719925474099300", "1", "0"]


def test_scale_linear_clamped(spark):
    got = values(spark, codes.scale_linear_clamped, [0, 1, 25, 50, 900, None], "bigint")
    assert got[:5] == [1.0, 8.0, 200.0, 400.0, 400.0]
    assert got[5] is None


@pytest.mark.parametrize("total", [1, 2, 7, 13, 49, 50])
def test_scale_equals_eight_times_total(spark, total):
    (got,) = values(spark, codes.scale_linear_clamped, [total], "bigint")
    assert math.isclose(got, 8 * min(total, 50))


def python_parse(text):
    """Plain-Python statement of the decimal-comma parsing rule."""
    import re

    if text is None:
        return None
    s = text.replace(",", ".").strip()
    if not re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", s):
        return None
    value = float(s)
    return value if math.isfinite(value) else None


def test_parse_decimal_comma_matches_plain_python(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = st.lists(st.text(alphabet="0123456789+-.,eE nN\tx\xa0\u202f", max_size=12), min_size=20, max_size=60)
    seen = []

    @settings(max_examples=15, deadline=None)
    @given(texts)
    def check(batch):
        got = values(spark, codes.parse_decimal_comma, batch)
        for text, value in zip(batch, got):
            expected = python_parse(text)
            assert (value is None and expected is None) or math.isclose(value, expected), (text, value, expected)
        seen.extend(batch)

    check()
    assert seen


def test_normalize_code_matches_plain_python(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    def expected(text):
        if python_parse(text.replace(",", "#")) is None:
            return None
        return str(int(Decimal(text.strip()))) if abs(float(text)) >= 1 else "0"

    texts = st.lists(st.text(alphabet="0123456789+-. eE", max_size=8), min_size=20, max_size=60)

    @settings(max_examples=10, deadline=None)
    @given(texts)
    def check(batch):
        got = values(spark, codes.normalize_code, batch)
        assert got == [expected(t) for t in batch]

    check()
