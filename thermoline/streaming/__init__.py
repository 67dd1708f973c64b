"""Structured Streaming jobs that incrementally update stored tables.

Readings can arrive days late and invalidate earlier results. A watermark would drop this late data, and without one
Spark's state store would grow without bound. These jobs therefore keep their state in Parquet tables, read only the
state that a micro-batch affects, and commit state and results atomically.

A step is a micro-batch handler with the signature `(store, batch, ...)`; `jobs` connects each step to its stream.
"""
