"""kiln: DataFrame and Structured Streaming operators for event ingest and table analysis.

Every operator takes and returns Spark DataFrames and names columns through
arguments, so it composes with ``DataFrame.transform``.  The ``plans`` package
binds operators to concrete tables; ``sources`` reads them; ``streaming`` holds
the long-running jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
