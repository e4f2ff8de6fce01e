"""Continuous versions of the lake's jobs, built on Structured Streaming.

Appending jobs use the file sink, which commits each micro-batch exactly once. Jobs that
maintain aggregates under late data use :class:`~saleslake.streaming.upsert.RangeUpsert`, a
``foreachBatch`` handler that keeps partial rows by key range and makes only the ranges anew that
a batch touches; a batch replayed after a restart never counts a line twice.
"""
