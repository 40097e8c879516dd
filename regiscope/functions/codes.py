"""Column expressions used across the register workflows.

All of them are native Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent.
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# White space allowed around a number: every character Python's str.isspace()
# accepts (ASCII separators, NEL, no-break space and the other Unicode spaces).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def department_code(code: str | Column) -> Column:
    """The department of a commune code: its first two characters.

    A one-character code gives itself; NULL or empty text gives NULL.  Nothing is
    trimmed or case-folded, so ``2A004`` gives ``2A`` and ``97411`` gives ``97``.
    """
    return F.nullif(F.substring(_col(code), 1, 2), F.lit(""))


def parse_number(text: str | Column) -> Column:
    """Read text as a finite double, or NULL when it is not a plain decimal number.

    Unlike a bare cast, this rejects type suffixes (``1d``), hexadecimal forms,
    ``NaN`` and ``Infinity``; overflowing values also give NULL.  Surrounding
    white space, no-break spaces included, is trimmed first; the text is then
    tested once with a regular expression and cast once, keeping the expression
    cheap when Spark copies it into pushed-down filters.
    """
    t = F.btrim(_col(text), F.lit(WHITE_SPACE))
    value = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_decimal_comma(text: str | Column) -> Column:
    """Parse coordinate text that may use a decimal comma.

    Every comma becomes a point first, so ``48,85`` gives 48.85 while
    ``1,234.5`` (two points after the replacement) gives NULL.
    """
    return parse_number(F.translate(_col(text), ",", "."))


def normalize_code(code: str | Column) -> Column:
    """Write a numeric code as a plain integer so it matches dictionary keys.

    ``5499.0`` gives ``5499`` and ``0100`` gives ``100`` (the integer part, in
    plain decimal); NULL or text that is not a number gives NULL.  The digits are
    taken from the text, so long codes come out exactly; an exponent moves the point.

    Nearly all codes are plain integers already.  One short test finds them, so the work for
    the others is not done per row, wherever Spark moves this expression.
    """
    as_is = _col(code).rlike("^(?:0|[1-9][0-9]{0,99})$")
    text = F.btrim(_col(code), F.lit(WHITE_SPACE))
    value = parse_number(code)
    whole, rest, power = (
        F.regexp_extract(text, r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$", i) for i in (1, 2, 3)
    )
    length = F.length(whole) + F.coalesce(power.try_cast("int"), F.lit(0))
    digits = F.regexp_replace(F.rpad(F.concat(whole, rest), length, F.lit("0")), "^0+", "")
    sign = F.when(value < 0, "-").otherwise("")
    return F.when(as_is, _col(code)).when(F.abs(value) < 1, "0").when(value.isNotNull(), F.concat(sign, digits))


def scale_linear_clamped(
    value: str | Column,
    domain: tuple[float, float] = (0.125, 50.0),
    target: tuple[float, float] = (1.0, 400.0),
) -> Column:
    """Map a value linearly from ``domain`` onto ``target``, clamping outside values.

    A NULL value stays NULL; it is never clamped to the lower bound.
    """
    d0, d1 = domain
    r0, r1 = target
    v = _col(value).cast("double")
    clamped = F.least(F.greatest(v, F.lit(d0)), F.lit(d1))
    scaled = F.lit(r0) + (clamped - F.lit(d0)) * F.lit(r1 - r0) / F.lit(d1 - d0)
    return F.when(v.isNotNull(), scaled)
