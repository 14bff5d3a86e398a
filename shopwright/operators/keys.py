"""Foreign-key checks against a dimension's key set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.operators.rules import REASON, with_reason

_FOUND = "__key_found"


def key_set(dim: DataFrame, key: str, as_name: str | None = None,
            carry: tuple[str, ...] = (), unique: bool = False) -> DataFrame:
    """Non-null keys of a dimension, renamed to ``as_name``, each once.

    With ``unique`` (a clean dimension, unique on ``key`` by construction)
    no distinct -- and so no shuffle -- is added. ``carry`` columns come
    along and require a unique dimension, so one join can both check the
    key and fetch attributes such as a price.
    """
    name = as_name or key
    cols = [F.col(key).alias(name)] + [F.col(c) for c in carry]
    keys = dim.where(F.col(key).isNotNull()).select(*cols)
    return keys if (carry or unique) else keys.distinct()


def check_foreign_key(df: DataFrame, fk: str, keys: DataFrame, label: str,
                      reason: str = REASON) -> DataFrame:
    """Left-join ``keys`` on ``fk`` and flag rows whose key has no match.

    A null foreign key never matches. ``keys`` must hold each key once;
    its extra columns are added to the result. Spark broadcasts the key
    side when its measured size is under the broadcast threshold and
    otherwise sort-merges, splitting skewed key partitions adaptively.
    """
    if reason not in df.columns:
        df = df.withColumn(reason, F.lit(None).cast("string"))
    marked = keys.select("*", F.lit(True).alias(_FOUND))
    joined = df.join(marked, on=fk, how="left")
    return with_reason(joined, F.col(_FOUND).isNull(), label, reason, drop=(_FOUND,))
