"""Readers for the message topic and the stored tables."""

from tidewire.sources.messages import read_messages, stream_messages
from tidewire.sources.tables import (
    read_analytics, read_dictionary, read_hot, read_lexicon, read_table,
)

__all__ = ["read_analytics", "read_dictionary", "read_hot", "read_lexicon", "read_messages",
           "read_table", "stream_messages"]
