"""Structured Streaming jobs that update results incrementally as input files arrive.

Rows can arrive days or weeks late and must still be counted, so they cannot be dropped by a watermark, and
per-publisher state would grow unbounded in a state store. The jobs keep this state in date-partitioned
tables instead: each micro-batch is pre-aggregated and appended exactly once, and only the affected days
are recomputed. Old partitions need no processing until a late row arrives for them.
"""
