"""Structured Streaming jobs that update tables incrementally as files arrive.

Data can arrive arbitrarily late, so no job uses a watermark. State is therefore kept in stored,
partitioned tables rather than on executors, and a batch rewrites only the affected partitions.
"""
