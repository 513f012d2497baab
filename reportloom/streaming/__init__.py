"""Structured Streaming jobs that answer requests and incrementally update tables as responses arrive.

Responses may arrive days late and must still be processed, so there are no watermarks and Spark's state store can
never evict a key. The landing job still uses it because its state holds only IDs. The other jobs keep state in tables:
each micro-batch reads the affected rows and commits their updates as a single ``Store`` load.
"""
