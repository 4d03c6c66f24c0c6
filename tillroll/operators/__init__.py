"""Reusable DataFrame operators."""
from tillroll.operators.ranking import preview, top_per_group, with_rank
from tillroll.operators.sequences import PURCHASE_ORDER, heavy_keys, purchase_chunks, with_next
from tillroll.operators.sets import item_sets

__all__ = [
    "preview",
    "top_per_group",
    "with_rank",
    "PURCHASE_ORDER",
    "heavy_keys",
    "purchase_chunks",
    "with_next",
    "item_sets",
]
