"""Streaming jobs.

Each function takes streams and a store and returns writers, on which the caller sets a trigger and
calls ``start``. Most of these jobs must accept arbitrarily late data, so a watermark cannot bound
their state. They persist it in their own tables instead, partitioned by month, and each
micro-batch reads and rewrites only the affected partitions.
"""
