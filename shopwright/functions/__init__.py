"""Column expressions used by the cleaning rules.

Every function takes and returns a ``pyspark.sql.Column`` and is built
from JVM-side built-ins, so whole-stage code generation covers it.
"""

from shopwright.functions.text import (
    NA_TOKENS,
    normalize_email,
    null_na_tokens,
    trim_ws,
)
from shopwright.functions.vocab import (
    CATEGORIES,
    COUNTRIES,
    STATUSES,
    lookup,
    normalize_category,
    normalize_country,
    normalize_status,
)
from shopwright.functions.dates import DATE_FORMATS, date_format_index, parse_date
from shopwright.functions.numbers import (
    finite_number,
    parse_amount,
    parse_price,
    parse_quantity,
    round_cents,
    truncate_units,
)
from shopwright.functions.times import epoch_ms_to_ts, utc_day

__all__ = [
    "NA_TOKENS", "normalize_email", "null_na_tokens", "trim_ws",
    "CATEGORIES", "COUNTRIES", "STATUSES", "lookup", "normalize_category",
    "normalize_country", "normalize_status", "DATE_FORMATS", "date_format_index",
    "parse_date", "finite_number", "parse_amount", "parse_price", "parse_quantity",
    "round_cents", "truncate_units", "epoch_ms_to_ts", "utc_day",
]
