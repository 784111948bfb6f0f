"""Reusable DataFrame operators."""

from decennial.operators.ranking import align_periods, present_in_all, rank_within, top_k_per_group

__all__ = ["align_periods", "present_in_all", "rank_within", "top_k_per_group"]
