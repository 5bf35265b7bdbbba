"""Reading numbers out of text without ever failing a task on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(text: Column | str) -> Column:
    """Text read as a double after trimming blanks; NULL unless it is a plain decimal number.

    NaN, infinity and exponent forms are treated as not numeric, so they never form groups.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def whole_hours(text: Column | str) -> Column:
    """A zone offset such as ``-05``, `` -6``, ``+1`` or ``5.5`` as whole hours, truncated toward zero."""
    return decimal_or_null(text).try_cast("int")


def coerce(c: Column | str, type_name: str) -> Column:
    """Cast with NULL for values that do not fit, whatever the session's ANSI setting.

    Whole numbers written with a fraction, such as ``8.0``, are read as whole numbers, exactly up to
    the limits of the type. A number with a type letter, such as ``1.5f``, is no number.
    """
    direct = _col(c).try_cast(type_name)
    if type_name in ("double", "float"):
        return F.when(~_col(c).cast("string").rlike(r"[0-9.][dDfF]\s*$"), direct)
    if type_name not in ("tinyint", "smallint", "int", "bigint", "long"):
        return direct
    number = _col(c).cast("string").try_cast("decimal(38,18)")
    return F.coalesce(direct, F.when(number % 1 == 0, number.try_cast(type_name)))
