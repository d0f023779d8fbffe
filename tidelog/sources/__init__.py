"""Readers for the record log and its companion tables."""

from .tables import (
    from_offsets,
    read_live_messages,
    read_offset_commits,
    read_records,
    read_registry,
    read_registry_log,
    read_snapshot,
    stream_live_messages,
    stream_records,
    table_path,
)

__all__ = [
    "from_offsets",
    "read_live_messages",
    "read_offset_commits",
    "read_records",
    "read_registry",
    "read_registry_log",
    "read_snapshot",
    "stream_live_messages",
    "stream_records",
    "table_path",
]
