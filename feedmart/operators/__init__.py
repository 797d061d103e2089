"""Reusable table operators."""

from feedmart.operators.dedup import keep_first, keep_last
from feedmart.operators.topk import top_k

__all__ = ["keep_first", "keep_last", "top_k"]
