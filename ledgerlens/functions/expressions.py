"""Scalar column expressions shared by the fact, the star and the measures.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import AMOUNT

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(ts: ColumnOrName) -> tuple[Column, Column, Column]:
    """Calendar year, month (1-12) and quarter (1-4) of a date or timestamp."""
    t = _col(ts)
    return F.year(t), F.month(t), F.quarter(t)


def month_name(ts: ColumnOrName) -> Column:
    """Full English month name with an initial capital, e.g. ``September``."""
    return F.date_format(_col(ts), "MMMM")


def year_quarter(ts: ColumnOrName) -> Column:
    """Label such as ``2024-Q3``; a NULL date gives ``-Q`` (missing parts are skipped)."""
    t = _col(ts)
    return F.concat_ws("", F.year(t).cast("string"), F.lit("-Q"), F.quarter(t).cast("string"))


def label_missing(c: ColumnOrName, label: str) -> Column:
    """Replace NULL with a label such as ``No Category``."""
    return F.coalesce(_col(c), F.lit(label))


def line_cost(qty: ColumnOrName, unit_cost: ColumnOrName) -> Column:
    """Quantity times the product's standard cost, as an amount."""
    return (_col(qty) * _col(unit_cost)).cast(AMOUNT)


def line_profit(amount: ColumnOrName, qty: ColumnOrName, unit_cost: ColumnOrName) -> Column:
    """Line revenue less line cost; negative for lines sold below cost."""
    return (_col(amount) - line_cost(qty, unit_cost)).cast(AMOUNT)


def discount_flag(discount: ColumnOrName) -> Column:
    """``Yes`` for a positive discount; ``No`` for zero, negative or NULL."""
    return F.when(_col(discount) > 0, F.lit("Yes")).otherwise(F.lit("No"))


def as_double(c: ColumnOrName) -> Column:
    return _col(c).cast("double")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName, alt=0.0) -> Column:
    """Ratio in double precision; ``alt`` when the denominator is 0 or NULL."""
    n, d = as_double(numerator), as_double(denominator)
    return F.when(d.isNotNull() & (d != 0), n / d).otherwise(F.lit(alt).cast("double"))


def margin_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Ratio x 100 rounded half away from zero to 2 places; NULL on a 0 or NULL denominator."""
    n, d = as_double(numerator), as_double(denominator)
    return F.round(F.when(d != 0, n / d * 100), 2)


def blank_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """``left - right`` where a missing side counts as 0, NULL only if both are missing."""
    a, b = _col(left), _col(right)
    diff = F.coalesce(a, F.lit(0).cast(AMOUNT)) - F.coalesce(b, F.lit(0).cast(AMOUNT))
    return F.when(a.isNull() & b.isNull(), F.lit(None).cast(AMOUNT)).otherwise(diff.cast(AMOUNT))


def growth(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """(current - previous) / previous in doubles; a NULL current counts as 0,
    and growth is 0 when there is no previous value (NULL or 0)."""
    cur = F.coalesce(as_double(current), F.lit(0.0))
    prev = as_double(previous)
    return F.when(prev.isNotNull() & (prev != 0), (cur - prev) / prev).otherwise(F.lit(0.0))


def geo_key(country: ColumnOrName, state: ColumnOrName, territory: ColumnOrName) -> Column:
    """Composite key of a (country, state, territory) triple.

    A JSON array keeps positions and writes NULL as ``null`` (unquoted), so a
    missing part never collides with any string, and equal triples always get
    the same key.
    """
    return F.to_json(F.array(_col(country), _col(state), _col(territory)))
