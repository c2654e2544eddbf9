"""keyflow: keyed event analytics on Spark DataFrames.

Batch and Structured Streaming jobs over raw event feeds: parsing of text,
CSV and JSON lines, routing, grouped and running aggregates, time, session and
count windows, and stateful per-key alarm rules with cooldowns. Every
operator is a plain ``DataFrame -> DataFrame`` function planned by Catalyst;
Python runs inside tasks only where a sequential per-key fold needs it.
"""

__all__ = ["schemas", "session"]
