"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark, because duplicates and late orders must be handled however late they
arrive. State is therefore unbounded and is stored in RocksDB rather than on the executor heap.
"""
