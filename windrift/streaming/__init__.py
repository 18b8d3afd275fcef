"""Structured Streaming versions of the operators.

Streams use event time with a watermark: rows more than ``delay`` behind the
largest event time seen may be dropped, and each window is emitted once, when
the watermark passes its end.  Redelivered copies are dropped with
watermark-bounded state.  Plain aggregates are Spark's own stateful
aggregations; ordered per-key logic (count windows, sequence patterns) keeps
its state with ``applyInPandasWithState`` and releases rows in event order
once the watermark has passed them.
"""
