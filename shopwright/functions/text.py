"""Text clean-up: missing-value tokens, white-space trimming, e-mail case."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that CSV feeds use for "missing". A field equal to one of
# these, exactly and before any trimming, is read as null.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Characters stripped from both ends of a value: Unicode white space plus
# the four ASCII information separators, which general-purpose string
# stripping also drops.
# In order: tab, line feed, vertical tab, form feed, carriage return; the
# file, group, record and unit separators; space, next line, no-break
# space, ogham space mark; en quad through hair space; line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f"
    " \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def sql_string(value: str) -> str:
    """``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values) -> Column:
    """A literal array of strings, built as one expression."""
    return F.expr("array(" + ", ".join(sql_string(v) for v in values) + ")")


def is_na_token(c: Column) -> Column:
    """True when the value is one of ``NA_TOKENS`` (exact, untrimmed)."""
    return F.array_contains(string_array(NA_TOKENS), c)


def null_na_tokens(c: Column) -> Column:
    """Null when the value is one of ``NA_TOKENS``; otherwise unchanged."""
    return F.when(is_na_token(c), F.lit(None).cast("string")).otherwise(c)


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing Unicode white space; inner space stays.

    Null stays null and an all-blank value becomes the empty string.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_padded(c: Column) -> Column:
    """True when the value starts or ends with white space."""
    return c != trim_ws(c)


def normalize_email(c: Column) -> Column:
    """Trimmed, fully lower-cased address; shape is judged elsewhere."""
    return F.lower(trim_ws(c))
