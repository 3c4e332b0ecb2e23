"""Structured Streaming jobs that incrementally update stored tables.

Some platform events arrive weeks late and must still be counted in reports, so no job uses a
watermark. State bounded by the reporting range is kept in Spark's state store; unbounded state is
kept in date-partitioned auxiliary tables.
"""
