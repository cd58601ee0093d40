"""Measures written as a number followed by a unit, and CSV cell defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions.text import tok

# A plain decimal number with '.' as decimal point and no thousands separator.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# Unit-bearing texts that stand for "no value" in the daily-totals history.
INDETERMINATE = "Indeterminate"
INDETERMINATE_DISTANCE = "Indeterminate metros"
# Label written in place of an empty accident cell.
NOT_RECORDED = "NR"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(c: Column | str, decimal: str = ".", thousands: str | None = None) -> Column:
    """The text as a double when it is a plain number, else null.

    ``decimal`` and ``thousands`` name the separators the source uses; by
    default a number has '.' as decimal point and no thousands separator, so
    ``70,5`` and ``1.234.567`` are null.
    """
    col = _c(c)
    if thousands:
        col = F.regexp_replace(col, "[" + "\\" + thousands + "]", "")
    if decimal != ".":
        col = F.translate(col, decimal, ".")
    return F.when(col.rlike(PLAIN_NUMBER), col.try_cast("double"))


def strip_unit(c: Column | str, decimal: str = ".", thousands: str | None = None) -> Column:
    """Number before the first space, as a double (separators as in :func:`plain_number`)."""
    return plain_number(tok(c, 0), decimal, thousands)


def strip_unit_long(c: Column | str) -> Column:
    """Number before the first space, as a bigint (digits only)."""
    t = tok(c, 0)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("long"))


def distance_metres(c: Column | str) -> Column:
    """0 for exactly ``Indeterminate metros``, else the leading number."""
    col = _c(c)
    return F.when(col == F.lit(INDETERMINATE_DISTANCE), F.lit(0.0)).otherwise(strip_unit(col))


def duration_seconds(c: Column | str) -> Column:
    """``12 min 30 seg`` -> 750: token 0 times 60 plus token 2; 0 when indeterminate."""
    col = _c(c)
    return (F.when(tok(col, 0) == F.lit(INDETERMINATE), F.lit(0.0))
            .otherwise(plain_number(tok(col, 0)) * F.lit(60.0) + plain_number(tok(col, 2))))


def default_label(c: Column | str) -> Column:
    """Empty or null becomes ``NR``."""
    return F.coalesce(F.nullif(_c(c), F.lit("")), F.lit(NOT_RECORDED))


def default_count(c: Column | str) -> Column:
    """Empty or null becomes 0; text that is not an integer becomes null."""
    v = F.coalesce(F.nullif(_c(c), F.lit("")), F.lit("0"))
    return F.when(v.rlike(PLAIN_INTEGER), v.try_cast("int"))
