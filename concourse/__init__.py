"""Airport operations analytics on Spark: itineraries, reports, integrity checks,
changes, retention, streaming counters and access audits."""

__version__ = "0.1.0"
