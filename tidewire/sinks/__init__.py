"""Sinks: the keyed hot store, the partitioned analytics store and the tier files."""

from tidewire.sinks.files import ensure_table, write_partitioned, write_tier
from tidewire.sinks.segments import SegmentLog
from tidewire.sinks.store import ArticleStore

__all__ = ["ArticleStore", "SegmentLog", "ensure_table", "write_partitioned", "write_tier"]
