"""Keep-first deduplication in a stored order.

DataFrames have no row order, so "first" is the smallest value of an
explicit order column (a file line, a staged position or a struct of
them). ``dropDuplicates`` keeps an arbitrary row and cannot report the
losers, so it is not used.

Plan shape, the same for every input size: a grouped ``min`` finds the
position of the first row per key. It is partially aggregated before the
shuffle, so a key holding a large share of the rows collapses on the map
side. The winning positions are then joined back to the rows on the
position itself. Positions are unique, so that join has no hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.operators.rules import REASON, with_reason

_FIRST = "__first_in_group"


def keep_first(df: DataFrame, key: str, order: str, label: str,
               reason: str = REASON, among_valid: bool = True) -> DataFrame:
    """Flag every competing row but the first per ``key`` with ``label``.

    With ``among_valid`` only rows whose ``reason`` is still null compete,
    so an invalid first copy does not block a valid later one. Otherwise
    every row competes and an earlier invalid copy still wins the key.
    Null keys form one group. ``order`` must be unique per row.
    """
    if reason not in df.columns:
        df = df.withColumn(reason, F.lit(None).cast("string"))
    competes: Column = F.col(reason).isNull() if among_valid else F.lit(True)
    firsts = (df.where(competes).groupBy(key).agg(F.min(order).alias(_FIRST))
              .select(_FIRST))
    joined = df.join(firsts, F.col(order) == F.col(_FIRST), "left")
    return with_reason(joined, competes & F.col(_FIRST).isNull(), label, reason, drop=(_FIRST,))
