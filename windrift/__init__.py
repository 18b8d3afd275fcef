"""windrift: windowed event analytics on Spark DataFrames and Structured Streaming.

The library turns raw event tables -- counter readings, device state signals and
queued web-server access logs -- into windowed sums, count windows, state
transition counts, time-limited sequence patterns with alerts and per-client
error counts.  Every operator is a function from DataFrame to DataFrame built on
the public Spark API, so the same logic runs on recorded tables and on streams.
"""

__version__ = "0.1.0"
