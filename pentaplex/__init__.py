"""pentaplex: match download planning, pairing and statistics for a five-a-side team game, on Spark.

The library is a set of DataFrame-to-DataFrame operators (``operators``), scalar column helpers
(``functions``), table readers, codecs and sinks (``sources``), whole jobs over a folder of tables
(``plans``) and Structured Streaming jobs (``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
