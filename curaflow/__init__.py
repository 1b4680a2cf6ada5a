"""curaflow: Spark jobs for daily snapshots of nested healthcare-facility records.

The package validates and deduplicates raw facility snapshots into curated
Parquet tables, quarantines bad input with a reason, reports accreditations
that are about to expire and counts accredited facilities per state, as batch
jobs or as new files arrive.

Layout:

* ``functions``  column expressions (trimming, strict numbers and dates, JSON lines)
* ``sources``    declared schemas and readers for tables and raw NDJSON files
* ``operators``  pure DataFrame -> DataFrame transforms (rules, reports, audits)
* ``sinks``      writers for partitioned Parquet, CSV exports and NDJSON
* ``plans``      whole jobs that read, transform and write
* ``streaming``  the same jobs driven by Structured Streaming file sources
* ``jobs``       one function per named query, taking ``(spark, tables_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
