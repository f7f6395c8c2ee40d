"""Continuous jobs built on Structured Streaming.

No job sets an event-time watermark, because a replica must not drop late-arriving changes.
State is therefore kept on disk, in RocksDB state stores or in lake tables.
"""
