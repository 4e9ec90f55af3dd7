"""DataFrame -> DataFrame operators over lines, tokens, counts and stores."""

from wordtally.operators.alerts import pending_breaches, threshold_alerts, threshold_breaches
from wordtally.operators.audit import late_records, redelivery_audit
from wordtally.operators.counts import assign_window, latest_per_key, union_all, window_counts, word_totals
from wordtally.operators.scan import prior_max, running_count
from wordtally.operators.sketches import approx_distinct_per_window, heavy_hitters
from wordtally.operators.tokens import (
    drop_empty_names,
    keep_listed,
    keep_words,
    pair_with_one,
    route_by_prefix,
    select_route,
    tokenize,
)
from wordtally.operators.upserts import hash_upsert, key_upsert, store_upsert

__all__ = [
    "approx_distinct_per_window",
    "assign_window",
    "drop_empty_names",
    "hash_upsert",
    "heavy_hitters",
    "keep_listed",
    "keep_words",
    "key_upsert",
    "late_records",
    "latest_per_key",
    "pair_with_one",
    "pending_breaches",
    "prior_max",
    "redelivery_audit",
    "route_by_prefix",
    "running_count",
    "select_route",
    "store_upsert",
    "threshold_alerts",
    "threshold_breaches",
    "tokenize",
    "union_all",
    "window_counts",
    "word_totals",
]
