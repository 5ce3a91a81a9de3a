"""Reusable column expressions. All are built-in Spark functions, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Email pattern of the customer contract: local part, '@', domain with a dot and a 2+ letter suffix.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White-space characters removed by trimming: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\f\r"


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed value, or null when null or blank."""
    t = trim_ws(c)
    return F.when(t != "", t)


def is_blank(c: str | Column) -> Column:
    """True when null or only white space."""
    return col_of(c).isNull() | (trim_ws(c) == "")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, null when den is 0 or null (never raises under ANSI mode)."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    return F.coalesce(ratio(num, den), F.lit(0.0))


def is_number(c: str | Column) -> Column:
    """Not null and not NaN."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x)


ASCII_NON_DIGITS = "".join(chr(i) for i in range(1, 128) if not chr(i).isdigit())


def digits_as_long(c: str | Column) -> Column:
    """All decimal digits of a string, in order, read as a long; null when there are none.

    Removing the same characters from every value is several times faster than finding the characters to
    remove in each, which only values with other than ASCII characters need.
    """
    others = F.translate(col_of(c), "0123456789", "")
    digits = F.call_function("translate", col_of(c), others, F.lit(""))
    return F.coalesce(F.translate(col_of(c), ASCII_NON_DIGITS, "").try_cast("bigint"), digits.try_cast("bigint"))


def period_key(year: str | Column, month: str | Column) -> Column:
    """year*100 + month when both are present and month is 1..12, else null."""
    y, m = col_of(year), col_of(month)
    return F.when(y.isNotNull() & m.between(1, 12), y * 100 + m)


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of the month, null unless :func:`period_key` is defined."""
    y, m = col_of(year), col_of(month)
    return F.when(y.isNotNull() & m.between(1, 12), F.make_date(y, m, F.lit(1)))


def date_key(d: str | Column) -> Column:
    """A date as the integer yyyymmdd."""
    x = col_of(d)
    return F.year(x) * 10000 + F.month(x) * 100 + F.dayofmonth(x)


def sql_type_name(dt: T.DataType) -> str:
    """Lower-case SQL type name, as in ``bigint`` or ``map<string,string>``."""
    return dt.simpleString()


def matches_whole(value: Column, pattern: str) -> Column:
    """Whether the whole value matches; ``$`` alone would let a final line break pass."""
    return value.rlike(rf"\A(?:{pattern})\z")
