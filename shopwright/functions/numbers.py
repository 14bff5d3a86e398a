"""Exact decimal parsing of prices, quantities and amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwright.functions.text import trim_ws

# A plain finite decimal: optional sign, digits with an optional fraction
# (or a bare leading '.'), optional exponent. No separators, no 'inf'/'nan'.
FINITE_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Values are parsed at 18 places first and then rounded half to even to
# the stored scale, because a direct cast to the stored scale rounds half up.
_WIDE = "decimal(38,18)"


def finite_number(c: Column, scale: int = 6, precision: int = 18) -> Column:
    """Text that is a finite decimal number, as ``decimal(precision, scale)``.

    Anything else -- junk, thousands separators, inner spaces, empty text,
    values too large for the type -- is null.
    """
    wide = F.when(c.rlike(FINITE_NUMBER), c.try_cast(_WIDE))
    return F.bround(wide, scale).try_cast(f"decimal({precision},{scale})")


def parse_price(c: Column) -> Column:
    """Catalogue price: drop every '$', trim, then a finite number."""
    return finite_number(trim_ws(F.translate(c, "$", "")))


def parse_quantity(c: Column) -> Column:
    """Order quantity: trimmed finite number, fractions kept; no '$' removal."""
    return finite_number(trim_ws(c))


def parse_amount(c: Column) -> Column:
    """Order amount: trim, drop every '$', trim again, then a finite number."""
    return finite_number(trim_ws(F.translate(trim_ws(c), "$", "")))


def truncate_units(c: Column) -> Column:
    """Whole units, truncated toward zero (2.7 -> 2, -1.5 -> -1)."""
    return c.cast("decimal(38,6)").cast("bigint")


def round_cents(c: Column) -> Column:
    """Round half to even on the exact decimal value, to two places.

    An amount too large for the warehouse column becomes null.
    """
    return F.bround(c, 2).try_cast("decimal(18,2)")
