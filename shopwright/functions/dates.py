"""Calendar dates written in several formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwright.functions.text import trim_ws

# The accepted date layouts, tried in this order; the first one that
# yields a real calendar date wins. Each is (name, full-match guard,
# Spark datetime pattern). Years have exactly four digits, days and
# months one or two.
DATE_FORMATS = (
    ("iso", r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    ("us", r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    ("mon", r"^\d{1,2}-[A-Za-z]{3}-\d{4}$", "d-MMM-yyyy"),
    ("dayfirst", r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
)


def _try(c: Column, guard: str, pattern: str) -> Column:
    return F.when(c.rlike(guard), F.try_to_date(c, pattern))


def parse_date(c: Column) -> Column:
    """Trim the text and parse it with the first fitting format, else null.

    '03/04/2024' is 4 March (month first wins); '28/03/2024' falls
    through to day first; '2024-02-30' and '1/2/24' are null.
    """
    t = trim_ws(c)
    return F.coalesce(*[_try(t, guard, pattern) for _, guard, pattern in DATE_FORMATS])


def date_format_index(c: Column) -> Column:
    """1-based index of the first format the trimmed value fits, else null."""
    t = trim_ws(c)
    branches = None
    for i, (_, guard, pattern) in enumerate(DATE_FORMATS, start=1):
        fits = t.rlike(guard) & F.try_to_date(t, pattern).isNotNull()
        branches = F.when(fits, F.lit(i)) if branches is None else branches.when(fits, F.lit(i))
    return branches
