"""Reading report-card numbers written with either decimal mark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake.functions.text import strip_unicode, _col

# Optional sign, digits, at most one decimal mark (after separators are resolved).
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def parse_number(c: Column | str) -> Column:
    """Text to double, NULL when the text is not a number.

    Outer white space is removed. When the text holds a comma, dots are
    thousands separators and the comma is the decimal mark ('1.234,5' is
    1234.5); otherwise a dot is the decimal mark. Words and tokens give NULL.
    """
    s = strip_unicode(_col(c))
    normal = F.when(
        F.instr(s, ",") > 0, F.translate(F.replace(s, F.lit("."), F.lit("")), ",", ".")
    ).otherwise(s)
    return F.when(normal.rlike(_NUMBER), normal.try_cast("double"))
