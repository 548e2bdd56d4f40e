"""Reusable DataFrame operators built from Spark's relational primitives."""

from paddock.operators.dedup import latest_per_key, one_per_key
from paddock.operators.ranking import rank_all, rank_within, semi_join, top_k_with_ties

__all__ = ["latest_per_key", "one_per_key", "rank_all", "rank_within", "semi_join", "top_k_with_ties"]
