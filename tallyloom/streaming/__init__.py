"""Tables that are updated incrementally as files arrive.

Late data can affect any earlier month, so a watermark could never safely evict state. Per-entry
and per-deal state is held in Spark's RocksDB state store, where a batch accesses only its own
keys. Totals are stored in tables, and a batch rewrites only the affected partitions.
"""
