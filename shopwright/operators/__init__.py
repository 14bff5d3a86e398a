"""DataFrame operators: rule tagging, keep-first dedup, key checks,
row numbering, keyed merges, quarantine and profiling."""

from shopwright.operators.rules import REASON, flag, kept, rejected
from shopwright.operators.dedup import keep_first
from shopwright.operators.keys import check_foreign_key, key_set
from shopwright.operators.upsert import upsert, upsert_any_key

__all__ = [
    "REASON", "flag", "kept", "rejected", "keep_first", "check_foreign_key",
    "key_set", "upsert", "upsert_any_key",
]
