"""tallyline: validation and analytics of periodic agency reports on Spark.

The library checks annual transit reports (service, finance, fleet and
facility forms) against last year's figures and against each other, keeps an
append-only revision history of submissions, reshapes nested report feeds, and
mines past review-issue logs.  Every job is a DataFrame plan; paths, years and
run times are arguments.

Subpackages: ``sources`` (readers and writers), ``functions`` (column
functions), ``operators`` (generic table operators), ``plans`` (the jobs) and
``streaming`` (incremental ingestion).
"""

__all__ = ["functions", "operators", "plans", "session", "sources", "streaming"]
