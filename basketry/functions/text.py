"""Text tests used by the cleaning and validation steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number as typed in a sheet: optional sign, ASCII digits,
# an optional fraction and an optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Stock codes of services and fees begin with an ASCII letter.
SERVICE_CODE = r"^[A-Za-z]"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_cancellation(invoice_no: Column | str) -> Column:
    """True when the invoice number starts with an upper-case ``C``."""
    return col(invoice_no).startswith("C")


def is_service_code(stock_code: Column | str) -> Column:
    return col(stock_code).rlike(SERVICE_CODE)


def present(c: Column | str) -> Column:
    """Non-null and not empty after trimming blanks."""
    c = col(c)
    return c.isNotNull() & (F.length(F.trim(c)) > 0)


def is_decimal_text(c: Column | str) -> Column:
    """Trimmed text is a finite decimal number (NaN, inf, 1,234 and non-ASCII digits fail)."""
    t = F.trim(col(c))
    parsed = t.try_cast("double")
    return F.coalesce(
        t.rlike(DECIMAL_TEXT) & parsed.isNotNull() & ~F.isnan(parsed) & (F.abs(parsed) < F.lit(float("inf"))),
        F.lit(False),
    )


def decimal_or_null(c: Column | str) -> Column:
    t = F.trim(col(c))
    return F.when(is_decimal_text(t), t.try_cast("double"))
