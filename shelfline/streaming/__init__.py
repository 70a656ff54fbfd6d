"""Structured Streaming jobs that update warehouse tables as archive files arrive.

The jobs keep late data and don't depend on arrival order, so they use no watermarks. Each writes
only the rows changed by a micro-batch, with exactly-once semantics across restarts.
"""
