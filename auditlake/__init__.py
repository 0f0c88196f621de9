"""auditlake: audit-log analytics for a BI service's activity feed, built on Spark.

The package reads the landed activity feed and metadata snapshots, turns them into
clean event tables, loads a day-partitioned audit table without duplicates, repairs
legacy audit tables, and computes the dashboard and monitoring tables on top.

Layout:
  functions/  column expressions (time parsing, text normalisation)
  sources/    readers and writers (landed tables, feed pages, catalogs, audit store)
  operators/  reusable DataFrame operators (dedup, enrichment, ordered runs, graphs)
  plans/      one function per analytic query, plus the job entry points
  streaming/  Structured Streaming jobs over the landing folder
"""

__version__ = "0.1.0"
