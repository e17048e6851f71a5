"""marketlens: news, search interest and share prices as Spark DataFrame jobs.

The package is a library of column functions (``functions``), DataFrame
transforms (``operators``), table readers and writers (``sources``), ready-made
jobs over a folder of landed tables (``plans``) and Structured Streaming
jobs (``streaming``).  Nothing here starts a session at import time.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
