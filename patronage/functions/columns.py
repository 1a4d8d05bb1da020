"""Reusable column expressions.

Spark 4 runs in ANSI mode and sorts NaN above every number, so these helpers
turn NaN and infinities into NULL before values are compared or ranked, and
use ``try_divide`` where a denominator can be zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(col: Column | str) -> Column:
    """The value as a double, with NaN, +inf and -inf turned into NULL."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(d)


def numeric_or_null(col: Column | str) -> Column:
    """Any value read as a finite double: unparsable text, NaN and infinities give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return finite_or_null(c.cast("string").try_cast("double"))


def positive_price(col: Column | str) -> Column:
    """True for a price above 0; NULL and NaN fail (Spark orders NaN above 0)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c > 0), F.lit(False))


def nonzero_quantity(col: Column | str) -> Column:
    """True for a quantity that is present and not 0; negative returns pass."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isNotNull() & (c != 0), F.lit(False))


def cancellation_flag(col: Column | str) -> Column:
    """True when the invoice number starts with upper-case ``C``; no trimming, NULL gives false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.startswith("C"), F.lit(False))


def revenue_columns(quantity: str = "Quantity", price: str = "UnitPrice") -> dict[str, Column]:
    """Line revenue and its split into gross sales, returns and net revenue."""
    line = F.col(quantity) * F.col(price)
    return {
        "line_revenue": line,
        "gross_revenue": F.greatest(line, F.lit(0.0)),
        "return_revenue": F.greatest(-line, F.lit(0.0)),
        "net_revenue": line,
    }


def py_floor_div(a: float, b: float) -> float:
    """Floor division of two doubles as Python does it (``1.0 // 0.1 == 9.0``)."""
    return a // b


def exact_sum(col: Column | str) -> Column:
    """Sum of doubles through ``decimal(38, 18)``: exact and independent of row order, returned as double.

    Plain floating sums change in the last bits with partitioning, which can
    reorder ties between campaigns that chose the same customers.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(38,18)")).cast("double")
