"""Reusable DataFrame -> DataFrame building blocks."""

from roadlens.operators.intervals import interval_lookup, nearest_site
from roadlens.operators.keys import first_per_key, last_per_key, top_n_per_group
from roadlens.operators.stats import guarded_corr, nearest_rank

__all__ = ["first_per_key", "guarded_corr", "interval_lookup", "last_per_key", "nearest_rank", "nearest_site",
           "top_n_per_group"]
