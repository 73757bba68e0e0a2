"""Reusable DataFrame operators: deduplication, version closing, linked groups, dense keys, lookups and ranking."""

from velostar.operators.dedup import keep_latest
from velostar.operators.groups import linked_groups
from velostar.operators.versions import close_versions
from velostar.operators.keys import Keyed, with_surrogate_key
from velostar.operators.joins import lookup_join, spread_left_join, estimated_bytes
from velostar.operators.ranking import magnitude, rank_n
from velostar.operators.storage import shared_dir

__all__ = [
    "keep_latest",
    "close_versions",
    "linked_groups",
    "Keyed",
    "with_surrogate_key",
    "lookup_join",
    "spread_left_join",
    "estimated_bytes",
    "magnitude",
    "rank_n",
    "shared_dir",
]
