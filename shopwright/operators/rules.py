"""Tag, then split.

Every validation rule writes into one ``reason`` column, keeping the
first reason a row earns. Clean rows and rejects are then two filters of
the same frame, so no row can be lost or counted twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "reason"


def flag(df: DataFrame, failed: Column, label: str, reason: str = REASON) -> DataFrame:
    """Set ``reason`` to ``label`` where ``failed`` holds and no earlier rule fired.

    ``failed`` evaluating to null counts as passing; write rules so that a
    missing value fails explicitly (``coalesce(cond, True)``).
    """
    if reason not in df.columns:
        df = df.withColumn(reason, F.lit(None).cast("string"))
    return df.withColumn(
        reason, F.coalesce(F.col(reason), F.when(failed, F.lit(label))))


def first_reason(*rules: tuple[Column, str], reason: str = REASON) -> Column:
    """The reason column after applying ``(failed, label)`` rules in order.

    Equivalent to a chain of ``flag`` calls, as one expression.
    """
    return F.coalesce(F.col(reason), *[F.when(failed, F.lit(label)) for failed, label in rules])


def with_reason(df: DataFrame, failed: Column, label: str, reason: str = REASON,
                drop: tuple[str, ...] = ()) -> DataFrame:
    """``flag`` and drop helper columns in one projection."""
    cols = [F.col(c) for c in df.columns if c != reason and c not in drop]
    return df.select(*cols, first_reason((failed, label), reason=reason).alias(reason))


def kept(df: DataFrame, reason: str = REASON) -> DataFrame:
    """Rows that passed every rule, without the reason column."""
    return df.where(F.col(reason).isNull()).drop(reason)


def rejected(df: DataFrame, reason: str = REASON) -> DataFrame:
    """Rows that failed a rule, with their first reason."""
    return df.where(F.col(reason).isNotNull())
