"""Structured Streaming jobs for the pipeline stages and reports.

No job uses a watermark: duplicates and corrections are handled however late they arrive, so results do not
depend on arrival order, batch sizes or restarts. The trade-off is that state grows with the number of distinct
rows or keys; it is stored on disk in RocksDB.
"""
